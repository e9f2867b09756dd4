"""A Spark trip warehouse: load raw taxi-trip files, clean and de-duplicate them,
build star schemas by full rebuild or incremental load, audit them and serve
joined views and daily summaries."""
