"""Extract the URL components used to group pages: host, domain and TLD."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
)
# Match the last two labels, or three for country-code second-level domains, as in bbc.co.uk.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host, or the host itself if it has no dot."""
    return F.coalesce(F.nullif(F.regexp_extract(host, _DOMAIN, 1), F.lit("")), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, such as ``org`` or ``fr``; empty if the host has no dot."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)
