"""Runnable jobs: each reads the tables it needs from a folder of Parquet tables
and returns the analysis as a DataFrame, using the default parameters.

These are the entry points a scheduler or notebook calls with
``(spark, tables_dir)``; the analyses themselves live in the sibling modules
and take DataFrames, so they also run over catalog tables or streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.plans import current, estimates, profiles, registry, releases, reports, risk, sponsors, studies, violations
from trialscope.schema import LANDED_LINES_SCHEMA, TRIALS_COLUMNS, TRIALS_SCHEMA
from trialscope.session import new_run_folder, stored
from trialscope.streaming import registry as streams
from trialscope.sources import archives, catalog, exports, landed, staging
from trialscope.sources.tables import (
    file_inventory,
    preview_first_file,
    read_table,
    read_table_stream,
    register_tables,
)


def _trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trials")


def _violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "violations")


# ---------------------------------------------------------------- one release

def study_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL study ids in a release (one row, ``n``)."""
    return registry.study_count(_trials(spark, tables_dir))


def study_count_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct study ids in a release, a missing id counted as one more value."""
    return registry.study_count_with_null(_trials(spark, tables_dir))


def study_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole registry records (the nine fields, NULLs equal) in a release."""
    return registry.study_count_records(_trials(spark, tables_dir))


def type_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per study type, most frequent first; ``types`` restricts to listed values."""
    return registry.type_frequencies(_trials(spark, tables_dir))


def type_frequencies_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per study type for the four listed types only."""
    return registry.type_frequencies_listed(_trials(spark, tables_dir))


def top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k most frequent condition tokens of a release."""
    return registry.top_conditions(_trials(spark, tables_dir))


def top_conditions_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k most frequent condition tokens, ignoring empty and white-space-only ones."""
    return registry.top_conditions_nonblank(_trials(spark, tables_dir))


def top_unlisted_sponsors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k sponsors with most rows among those equal to no penalty parent."""
    return registry.top_unlisted_sponsors(_trials(spark, tables_dir), _violations(spark, tables_dir))


def top_unlisted_sponsors_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`top_unlisted_sponsors`, the missing sponsor ranked as one group."""
    return registry.top_unlisted_sponsors_with_null(_trials(spark, tables_dir), _violations(spark, tables_dir))


def completed_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed studies per calendar month of a completion year."""
    return registry.completed_by_month(_trials(spark, tables_dir))


def completed_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed studies per raw completion label containing the year."""
    return registry.completed_by_label(_trials(spark, tables_dir))


def completed_first_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed studies in the first nine recognised months that have any."""
    return registry.completed_first_months(_trials(spark, tables_dir))


def terminated_first_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminated studies in the first nine recognised months that have any."""
    return registry.terminated_first_months(_trials(spark, tables_dir))


def completed_interventional_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed interventional studies per raw completion label containing the year."""
    return registry.completed_interventional_by_label(_trials(spark, tables_dir))


def monthly_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed and terminated first-nine-month counts rendered as report lines."""
    return registry.monthly_report_text(_trials(spark, tables_dir))


def condition_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition token of a release with occurrences and distinct non-NULL study ids."""
    return releases.condition_frequencies(_trials(spark, tables_dir))


def top_conditions_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k most frequent non-blank condition tokens within each study type."""
    return releases.top_conditions_per_type(_trials(spark, tables_dir))


def completion_month_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per status and recognised completion month of one year."""
    return releases.completion_month_status_matrix(_trials(spark, tables_dir))


# ---------------------------------------------------------------- across releases

def studies_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct non-NULL ids and distinct records per release."""
    return releases.studies_per_release(_trials(spark, tables_dir))


def type_frequencies_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (release, study type), the missing type as its own group."""
    return releases.type_frequencies_per_release(_trials(spark, tables_dir))


def status_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (release, status, study type), NULLs as values."""
    return releases.status_type_counts(_trials(spark, tables_dir))


def completed_by_month_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per release and completion month, the year being the row's own release."""
    return releases.completed_by_month_per_release(_trials(spark, tables_dir))


def completion_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, completion labels (NULL included) that are not ``Mon YYYY``, with rows."""
    return releases.completion_label_audit(_trials(spark, tables_dir))


def duplicate_study_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur more than once within a release, with rows and distinct versions."""
    return releases.duplicate_study_ids(_trials(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release: rows, distinct rows over all twelve columns, and the surplus."""
    return releases.duplicate_records(_trials(spark, tables_dir))


def late_rows_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed on or after February 1 of the year after their release, and the latest landing."""
    return releases.late_rows_per_release(_trials(spark, tables_dir))


def study_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status transitions of studies between consecutive releases in which they appear."""
    return releases.study_status_changes(_trials(spark, tables_dir))


# ---------------------------------------------------------------- sponsors

def sponsor_study_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct non-NULL study ids per sponsor of a release, NULL sponsor included."""
    return sponsors.sponsor_study_counts(_trials(spark, tables_dir))


def top_unlisted_sponsors_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k leading unlisted sponsors of every release, ranked 1..k."""
    return sponsors.top_unlisted_sponsors_per_release(_trials(spark, tables_dir), _violations(spark, tables_dir))


def top_unlisted_sponsors_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted sponsor ranking with names matched by normal form (case, quotes, spacing ignored)."""
    return sponsors.top_unlisted_sponsors_normalized(_trials(spark, tables_dir), _violations(spark, tables_dir))


def sponsor_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms that more than one raw sponsor spelling maps to."""
    return sponsors.sponsor_spelling_variants(_trials(spark, tables_dir))


def sponsor_parent_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sponsor name and every parent name with row counts on each side (0 when absent)."""
    return sponsors.sponsor_parent_reconciliation(_trials(spark, tables_dir), _violations(spark, tables_dir))


def listed_sponsor_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sponsors that are penalty parents, with trial rows, violation rows and ``term`` offenses."""
    return sponsors.listed_sponsor_violations(_trials(spark, tables_dir), _violations(spark, tables_dir))


# ---------------------------------------------------------------- penalties

def parents_by_offense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (parent, offense) where the offense contains ``term`` and the headquarters match."""
    return violations.parents_by_offense(_violations(spark, tables_dir))


def records_per_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation records per parent, most first; the NULL parent appears with 0."""
    return violations.records_per_parent(_violations(spark, tables_dir))


def subsidiaries_per_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct penalised subsidiaries (companies other than the parent itself) and records per parent."""
    return violations.subsidiaries_per_parent(_violations(spark, tables_dir))


def offense_parents_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per headquarters country and state: distinct parents and records with an offense mentioning ``term``."""
    return violations.offense_parents_by_location(_violations(spark, tables_dir))


def violations_per_penalty_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct parents per penalty year, in year order."""
    return violations.violations_per_penalty_year(_violations(spark, tables_dir))


def penalty_totals_per_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent company: records, the total penalty amount, and records whose amount does not parse."""
    return violations.penalty_totals_per_parent(_violations(spark, tables_dir))


def completion_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed and terminated rows per release and completion year (the label's last four digits)."""
    return releases.completion_year_trend(_trials(spark, tables_dir))


# ---------------------------------------------------------------- estimates

def approx_study_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL study ids per release."""
    return estimates.approx_study_count(_trials(spark, tables_dir))


def approx_distinct_sponsors_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL sponsors per release, names compared exactly."""
    return estimates.approx_distinct_sponsors_per_release(_trials(spark, tables_dir))


def approx_top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k most frequent condition tokens of a release from bounded-memory sketches."""
    return estimates.approx_top_conditions(_trials(spark, tables_dir))


# ---------------------------------------------------------------- flagship

def registry_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship analysis: the 2021 unlisted sponsor ranking, tables loaded by name.

    The folder's tables are named as session views and read back by name, so
    the same call serves tables published in a catalog; nothing is written.
    """
    register_tables(spark, tables_dir, ("trials", "violations"))
    return registry.top_unlisted_sponsors(spark.table("trials"), spark.table("violations"))


# ---------------------------------------------------------------- landed files

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trial_archives")


def ingest_registry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed registry extracts into a fresh table (and quarantine) and return the table."""
    run = new_run_folder(spark, "ingest_registry")
    landed.ingest_registry_files(_landed(spark, tables_dir), f"{run}/registry", f"{run}/quarantine")
    return landed.read_registry_table(spark, f"{run}/registry")


def ingest_violation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed penalty files into a fresh table (and quarantine) and return the table."""
    run = new_run_folder(spark, "ingest_violations")
    landed.ingest_violation_files(_landed(spark, tables_dir), f"{run}/violations", f"{run}/quarantine")
    return landed.read_violation_table(spark, f"{run}/violations")


def quarantine_registry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed registry lines that cannot be parsed against their file's header, with a reason."""
    return landed.quarantine_registry_lines(_landed(spark, tables_dir))


def quarantine_violation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed penalty-file lines that cannot be parsed against their file's header, with a reason."""
    return landed.quarantine_violation_lines(_landed(spark, tables_dir))


def validate_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: required header names missing, a byte-order mark, repeated headers, lines."""
    return landed.validate_file_headers(_landed(spark, tables_dir))


def distinct_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw registry lines after dropping header lines (one row, ``n``)."""
    return landed.distinct_raw_lines(_landed(spark, tables_dir))


def positional_type_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per study type taken as the sixth ``|``-separated piece of raw registry lines."""
    return landed.positional_type_frequencies(_landed(spark, tables_dir))


def preview_sorted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten raw lines of the first landed registry extract (smallest ``.psv`` name)."""
    return preview_first_file(_landed(spark, tables_dir), 10)


# ---------------------------------------------------------------- archives

def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every safe member of every readable archive: archive, member, line_no, value."""
    return archives.read_archive_lines(_archives(spark, tables_dir))


def corrupt_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that do not read completely, and members whose names escape the target folder."""
    return archives.corrupt_archives(_archives(spark, tables_dir))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives or files that landed: base name, size and modification time, contents unread."""
    return file_inventory(_archives(spark, tables_dir))


def stage_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every archive as its own dataset partition in a fresh folder and return the staged rows."""
    dest = f"{new_run_folder(spark, 'stage_archives')}/datasets"
    staging.stage_archives(_archives(spark, tables_dir), dest)
    return staging.read_staged(spark, dest)


def archive_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-based analyses over one year's archives as (analysis, label, n) rows."""
    return reports.archive_month_report(_archives(spark, tables_dir), _violations(spark, tables_dir))


# ---------------------------------------------------------------- catalog and reports

def publish_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish trials and violations to ``registry_db`` and list its tables with row counts."""
    tables = {"trials": _trials(spark, tables_dir), "violations": _violations(spark, tables_dir)}
    return catalog.publish_catalog(spark, tables, "registry_db")


def registry_report_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-frame analyses of one release as (analysis, label, n) rows."""
    return reports.registry_report_frames(_trials(spark, tables_dir), _violations(spark, tables_dir))


def registry_report_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both tables to ``database``, then run the SQL analyses over the copies."""
    return reports.registry_report_sql(spark, _trials(spark, tables_dir), _violations(spark, tables_dir))


# ---------------------------------------------------------------- current table and owners

def merge_releases_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a fresh current-version table by upserting each release in turn; return it."""
    path = f"{new_run_folder(spark, 'current')}/current"
    current.merge_releases(spark, path, _trials(spark, tables_dir))
    return current.read_current(spark, path)


def merge_landed_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current table from the releases, ingest the landed extracts
    (quarantining bad lines) and upsert them over it; return the table."""
    run = new_run_folder(spark, "merge_landed")
    path = f"{run}/current"
    current.merge_releases(spark, path, _trials(spark, tables_dir))
    landed.ingest_registry_files(_landed(spark, tables_dir), f"{run}/registry", f"{run}/quarantine")
    parsed = landed.read_registry_table(spark, f"{run}/registry")
    current.upsert_current(spark, path, current.landed_candidates(parsed))
    return current.read_current(spark, path)


def ultimate_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent company's top-level owner, following company-to-parent links."""
    return violations.ultimate_parent(_violations(spark, tables_dir))


# ---------------------------------------------------------------- sponsors, studies and penalties

def similar_sponsor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sponsor names that one typing error turns into each other."""
    return sponsors.similar_sponsor_names(_trials(spark, tables_dir))


def sponsor_parent_matches_normalized(spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE) -> DataFrame:
    """Names that sponsors and penalised parents share in normal form, with every raw spelling."""
    return sponsors.sponsor_parent_matches_normalized(_trials(spark, tables_dir), _violations(spark, tables_dir), release)


def penalised_sponsor_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How studies ended in every release, for penalised sponsors and for all others."""
    return sponsors.penalised_sponsor_outcomes(_trials(spark, tables_dir), _violations(spark, tables_dir))


def parent_company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed parent company with its subsidiaries, penalties by year and current studies by status."""
    parents = read_table(spark, tables_dir, "parent_companies")
    return profiles.parent_company_profiles(parents, _violations(spark, tables_dir), merge_releases_current(spark, tables_dir))


def termination_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every ongoing study is to be terminated, and what speaks for it most."""
    return risk.termination_risk(merge_releases_current(spark, tables_dir))


def counting_differences(
    spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE, year: str = registry.DEFAULT_YEAR
) -> DataFrame:
    """Questions on a release that the usual ways of counting answer differently."""
    return reports.counting_differences(_trials(spark, tables_dir), _violations(spark, tables_dir), release, year)


def condition_tokens_normalized(spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE) -> DataFrame:
    """Condition frequencies without padding and case, next to the raw spellings."""
    return releases.condition_tokens_normalized(_trials(spark, tables_dir), release)


def study_durations(spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE) -> DataFrame:
    """Months from start to completion of completed studies, per study type."""
    return studies.study_durations(_trials(spark, tables_dir), release)


def condition_intervention_kinds(spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE) -> DataFrame:
    """Distinct studies per condition and kind of intervention."""
    return studies.condition_intervention_kinds(_trials(spark, tables_dir), release)


def related_conditions(spark: SparkSession, tables_dir: str, release: str = registry.DEFAULT_RELEASE, k: int = 5) -> DataFrame:
    """The conditions most often studied together with each condition."""
    return studies.related_conditions(_trials(spark, tables_dir), release, int(k))


def running_studies_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies that started, ended and were under way in every month, per study type."""
    return studies.running_studies_per_month(merge_releases_current(spark, tables_dir))


def release_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full, clean and varied every registry field of every release is."""
    return releases.release_column_profile(_trials(spark, tables_dir))


def export_current_registry(spark: SparkSession, tables_dir: str, target: str | None = None, file_records: int = exports.FILE_RECORDS) -> DataFrame:
    """Deliver the current studies as extract files below ``target`` (new by default); return their lines."""
    current_studies = stored(merge_releases_current(spark, tables_dir))
    return exports.export_registry(current_studies, target or new_run_folder(spark, "export"), int(file_records))


def penalties_before_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current study of a penalised parent, the latest penalty before it started and how many there were."""
    return studies.penalties_before_study(stored(merge_releases_current(spark, tables_dir)), _violations(spark, tables_dir))


def study_version_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What every study's record said from which release to which, kept in a table below ``target`` (new by default)."""
    target = target or new_run_folder(spark, "history")
    studies.extend_history(spark, target, _trials(spark, tables_dir))
    return studies.read_history(spark, target)


def archive_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies that were lost or altered between the archives and the published table."""
    return releases.archive_load_audit(stage_archives(spark, tables_dir), _trials(spark, tables_dir))


def staged_releases_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stage all archives below ``target`` (new by default) and compare their releases."""
    return reports.staged_releases_report(spark, _archives(spark, tables_dir), _violations(spark, tables_dir), target)


def refresh_current_report(
    spark: SparkSession, tables_dir: str, target: str | None = None, year: str = "2022", k: int = 10
) -> DataFrame:
    """Bring the landed files into lasting tables below ``target`` (new by default) and report on the current studies."""
    target = target or new_run_folder(spark, "refresh")
    tables = _trials(spark, tables_dir), _violations(spark, tables_dir), _landed(spark, tables_dir)
    return reports.refresh_current_report(spark, target, *tables, year=year, k=int(k))


# ---------------------------------------------------------------- streams

def _stream_of(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table's files read as a stream, every landed file in the next micro-batch."""
    return read_table_stream(spark, tables_dir, name, schema)


def stream_completed_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trials table into completed counts per release and month; return the result table."""
    run = new_run_folder(spark, "stream_completed")
    rows = _stream_of(spark, tables_dir, "trials", TRIALS_SCHEMA)
    query = streams.start_completed_by_month(spark, rows, f"{run}/result", f"{run}/checkpoint")
    streams.run_until_done(query)
    return streams.read_completed_by_month(spark, f"{run}/result")


def stream_sponsor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trials table into rows per release and sponsor; return the result table."""
    run = new_run_folder(spark, "stream_sponsors")
    rows = _stream_of(spark, tables_dir, "trials", TRIALS_SCHEMA)
    query = streams.start_sponsor_counts(spark, rows, f"{run}/result", f"{run}/checkpoint")
    streams.run_until_done(query)
    return streams.read_sponsor_counts(spark, f"{run}/result")


def stream_dedup_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trials table, passing each distinct row on once; return the output."""
    run = new_run_folder(spark, "stream_dedup")
    rows = _stream_of(spark, tables_dir, "trials", TRIALS_SCHEMA)
    query = streams.start_dedup(rows, f"{run}/output", f"{run}/checkpoint")
    streams.run_until_done(query)
    return spark.read.parquet(f"{run}/output").select(*TRIALS_COLUMNS)


def stream_merge_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: one row per study id, columns in their documented order."""
    run = new_run_folder(spark, "stream_current")
    rows = _stream_of(spark, tables_dir, "trials", TRIALS_SCHEMA)
    query = streams.start_merge_current(spark, rows, f"{run}/current", f"{run}/checkpoint")
    streams.run_until_done(query)
    return current.read_current(spark, f"{run}/current")


def stream_ingest_registry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested registry table, columns in their documented order."""
    run = new_run_folder(spark, "stream_ingest")
    lines = _stream_of(spark, tables_dir, "landed_lines", LANDED_LINES_SCHEMA)
    query = streams.start_ingest_registry_files(
        spark, lines, f"{run}/registry", f"{run}/quarantine", f"{run}/checkpoint"
    )
    streams.run_until_done(query)
    return landed.read_registry_table(spark, f"{run}/registry")
