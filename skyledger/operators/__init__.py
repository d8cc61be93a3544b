"""DataFrame operators that Spark lacks, and skew-resistant alternatives to built-ins that stall on hot keys."""
