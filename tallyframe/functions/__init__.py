"""Column-level functions: JVM expressions first, guarded Python UDFs where a caller's code must run."""
