"""Complete jobs over a folder of source tables.

Each public function here takes ``(spark, source_dir)`` (plus keyword parameters with
defaults) and returns a lazy DataFrame; the ``operators`` package holds the DataFrame-level
pieces they are built from.
"""

import datetime as dt

# As-of date the reports and model jobs use unless told otherwise. A fixed date keeps
# ages (and therefore results) reproducible between runs.
DEFAULT_AS_OF = dt.date(2025, 2, 28)
