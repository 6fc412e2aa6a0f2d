"""DataFrame-to-DataFrame transformations. Operators do not read from sources or write to sinks."""
