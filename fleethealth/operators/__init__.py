"""DataFrame -> DataFrame operators: catalog checks, text parsers and verdicts."""
