"""Column builders used inside larger plans: trimming, lenient numbers and dates,
dismissal-kind rules, the rain-rule word test, overs and run rates. Each module
also holds the equivalent DuckDB expressions used by the reference SQL."""
