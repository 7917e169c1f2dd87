"""DataFrame operators that Spark lacks, or whose built-in form sends a hot key to a single task."""
