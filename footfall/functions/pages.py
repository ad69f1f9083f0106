"""Column expressions for URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_template(url: Column | str) -> Column:
    """Normalize a URL to its template, e.g. ``/Article/17/?ref=a`` becomes ``/article/N``."""
    path = F.regexp_replace(F.lower(F.trim(url)), r"(?s)[?#,].*", "")
    templated_path = F.regexp_replace(path, r"/[^/0-9]*+[0-9][^/]*+", "/N")
    return F.regexp_replace(templated_path, r"(?<=.)/\z", "")
