"""DataFrame-to-DataFrame operators over task records, topic messages and progress reports."""
