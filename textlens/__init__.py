"""textlens: analysis of labelled short texts (posts and their sentiment labels) on Spark.

Subpackages: ``functions`` (Column expressions and small per-word helpers),
``operators`` (DataFrame operators), ``sources`` (scans and sinks),
``plans`` (one function per report, taking a session and a tables folder),
``streaming`` (Structured Streaming pipelines) and ``jobs`` (command-line jobs).
"""
