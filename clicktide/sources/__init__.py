"""Table definitions, raw text formats and output sinks."""
