"""Date parsing of the catalog's free-text addition dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts a catalog date may take: September 25, 2021, 9/25/2021 and
# 2021-09-25.  No text fits two of them, so the order only matters for
# speed: a failed attempt is costly, and the first layout is the common one.
DATE_FORMATS = ("MMMM d, yyyy", "M/d/yyyy", "yyyy-MM-dd")


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Strictly parse text into a date; other layouts and impossible dates
    give null rather than an error."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])
