"""SURT-style URL keys with the host reversed, so pages from the same domain sort together."""

import re
import string
from urllib.parse import quote

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(?P<host>\[[^/?#]*\]|[^/?#:]*)(?P<port>[^/?#]*)(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)
_DEFAULT_PORTS = (":", ":80", ":443")
_KEY_UPPER_BOUND = "\x7f"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII for a record header; use ``about:blank`` if missing."""
    return quote((url or "").strip(), safe=string.punctuation) or "about:blank"


def url_key(url: str | None) -> str:
    """``https://www.Example.org/A?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``; never fails."""
    parts = _URL_PATTERN.match(target_uri(url).lower())
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = "" if parts["port"] in _DEFAULT_PORTS else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def exact_range(url: str | None) -> list[tuple[str, str]]:
    """Return the inclusive key range that matches only this URL."""
    key = url_key(url)
    return [(key, key)]


def prefix_range(url: str | None) -> list[tuple[str, str]]:
    """Return the range of keys prefixed by this URL's key."""
    key = url_key(url)
    return [(key, key + _KEY_UPPER_BOUND)]


def domain_ranges(url: str | None) -> list[tuple[str, str]]:
    """Return the key ranges covering this URL's host, its subdomains and its other ports."""
    host = re.split("[:)]", url_key(url), maxsplit=1)[0]
    return [
        (host + delimiter, host + delimiter + _KEY_UPPER_BOUND) for delimiter in "),:"
    ]


KEY_RANGE_FUNCTIONS = {
    "exact": exact_range,
    "prefix": prefix_range,
    "domain": domain_ranges,
}
