"""Reusable DataFrame operators: frequencies, top-k, exclusion joins, version choice, link resolution."""
