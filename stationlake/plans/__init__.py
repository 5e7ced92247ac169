"""End-to-end jobs that connect operators to their sources and sinks. Each is safe to rerun after an interruption."""
