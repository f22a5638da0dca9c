"""DataFrame-to-DataFrame steps: tokenizing and parsing landed files, feature
tables, quality checks, store maintenance, incremental refresh and reports."""
