"""Pure column expressions that are evaluated in the JVM and perform no I/O."""
