"""Column expressions for ids, names, timecodes, sizes, paths and dump fields. All of them run inside the JVM."""
