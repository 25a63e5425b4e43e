"""DataFrame -> DataFrame building blocks of the poll pipeline."""
