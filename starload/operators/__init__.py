"""DataFrame-to-DataFrame building blocks. Column names are parameters; nothing here reads
or writes storage."""
