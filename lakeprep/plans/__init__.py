"""Jobs over a folder of input tables, one function per query.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` and returns a DataFrame.  Jobs that write (CSV folders,
staged files, catalog tables, a database, published pages) write under the
lake folder of their input source, inside the session's lake root (see
:func:`lakeprep.session.source_lake`), unless a location is passed.
"""
