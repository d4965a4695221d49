"""Column expressions: months, condition tokens, name normal forms and delimited-line parsing."""
