"""DataFrame operations that Spark lacks, designed so that no group has to fit in a single task."""
