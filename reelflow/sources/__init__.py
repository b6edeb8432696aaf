"""Table layouts, readers and writers, message codecs and the metrics store."""
