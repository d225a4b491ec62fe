"""Text helpers: strict JSON checking, name normalisation and fixed-point formatting.

The two Python helpers run as Arrow-batched pandas UDFs on columns of small
strings; everything else stays in JVM expressions.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDFs to Python workers by value, so executors need only
# pandas and the standard library, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# One JSON mark, string or other scalar with the white space around it.
_TOKEN = re.compile(r'[ \t\n\r]*(?:([\[\]{},:])|("(?:[^"\\]|\\.)*")|([^\s\[\]{},:"]+))[ \t\n\r]*', re.DOTALL)


class _DuplicateKey(ValueError):
    pass


def _unique_pairs(pairs):
    seen = set()
    for key, _ in pairs:
        if key in seen:
            raise _DuplicateKey(key)
        seen.add(key)
    return pairs


def _no_constants(name):
    raise ValueError(f"{name} is not JSON")


def is_one_json_document(text: str) -> bool:
    """True when ``text`` is exactly one RFC 8259 JSON value, optionally surrounded by white
    space, in which no object at any depth repeats a key."""
    try:
        json.loads(text, object_pairs_hook=_unique_pairs, parse_constant=_no_constants, parse_int=str)
    except RecursionError:
        return _is_one_deep_document(text)
    except ValueError:
        return False
    return True


def _is_one_deep_document(text: str) -> bool:
    """The same check token by token, for documents nested deeper than the parser can go."""
    open_keys: list[set | None] = []  # of every open object its keys, of every open array None
    wanted, at = "value", 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token:
            return False
        at = token.end()
        mark, string, scalar = token.groups()
        try:
            value = None if mark else json.loads(string or scalar, parse_constant=_no_constants, parse_int=str)
        except ValueError:
            return False
        if string and wanted in ("key", "key or end"):
            if value in open_keys[-1]:
                return False
            open_keys[-1].add(value)
            wanted = "colon"
        elif mark == ":" and wanted == "colon":
            wanted = "value"
        elif not mark and wanted in ("value", "value or end"):
            wanted = "next"
        elif mark in ("[", "{") and wanted in ("value", "value or end"):
            open_keys.append(set() if mark == "{" else None)
            wanted = "key or end" if mark == "{" else "value or end"
        elif mark == "," and wanted == "next" and open_keys:
            wanted = "value" if open_keys[-1] is None else "key"
        elif open_keys and (mark == "]" and open_keys[-1] is None and wanted in ("next", "value or end")
                            or mark == "}" and open_keys[-1] is not None and wanted in ("next", "key or end")):
            open_keys.pop()
            wanted = "next"
        else:
            return False
    return wanted == "next" and not open_keys


@F.pandas_udf(T.BooleanType())
def json_document_ok(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`is_one_json_document`; NULL input is acceptable (True)."""
    return texts.map(lambda t: True if t is None else is_one_json_document(t)).astype(bool)


def strings_in_array(text: str, name: str) -> list[str]:
    """The distinct strings in the array under the top-level key ``name`` of a JSON object, decoded.

    Empty when ``text`` is not exactly one well-formed object without repeated keys, or has no such
    array.  Other elements of the array are passed over.  Half a surrogate pair, which no text can
    hold, becomes U+FFFD.
    """
    try:
        found = json.loads(text, object_pairs_hook=lambda pairs: dict(_unique_pairs(pairs)),
                           parse_constant=_no_constants, parse_int=lambda digits: None)
    except RecursionError:
        values = _strings_in_deep_object(text, name) if _is_one_deep_document(text) else []
    except ValueError:
        return []
    else:
        values = found.get(name) if isinstance(found, dict) else None
        values = [v for v in values if type(v) is str] if isinstance(values, list) else []
    return list(dict.fromkeys(re.sub("[\ud800-\udfff]", "\ufffd", v) for v in values))


def _strings_in_deep_object(text: str, name: str) -> list[str]:
    """The strings in the array ``name`` of a well-formed object that is nested too deep for the parser."""
    depth, at, key, inside, found = 0, 0, None, False, []
    if text.lstrip()[:1] != "{":
        return found
    while at < len(text):
        token = _TOKEN.match(text, at)
        at = token.end()
        mark, string, _ = token.groups()
        if string and depth == 1:
            key = json.loads(string) if text[at:at + 1] == ":" else None
        elif string and depth == 2 and inside:
            found.append(json.loads(string))
        elif mark in ("[", "{"):
            depth += 1
            if depth == 2:
                inside = mark == "[" and key == name
        elif mark in ("]", "}"):
            depth -= 1
    return found


def json_strings(name: str):
    """A column function: :func:`strings_in_array` of ``name`` for every text, in batches; NULL has none."""
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def strings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else strings_in_array(t, name))

    return strings


def string_under(text: str, name: str) -> bytes | None:
    """The string under the top-level key ``name`` of a JSON object, decoded, as UTF-8.

    None when ``text`` is not exactly one well-formed object without repeated keys, or has no string there.
    Halves of surrogate pairs are kept apart, so that equal results mean equal strings.
    """
    try:
        found = json.loads(text, object_pairs_hook=lambda pairs: dict(_unique_pairs(pairs)),
                           parse_constant=_no_constants, parse_int=lambda digits: None)
    except RecursionError:
        value = _string_in_deep_object(text, name) if _is_one_deep_document(text) else None
    except ValueError:
        return None
    else:
        value = found.get(name) if isinstance(found, dict) else None
    return value.encode("utf-8", "surrogatepass") if type(value) is str else None


def _string_in_deep_object(text: str, name: str) -> str | None:
    """The string under ``name`` of a well-formed object that is nested too deep for the parser."""
    depth, at, key = 0, 0, None
    while at < len(text) and text.lstrip()[:1] == "{":
        token = _TOKEN.match(text, at)
        at = token.end()
        mark, string, _ = token.groups()
        if string and depth == 1:
            if text[at:at + 1] == ":":
                key = json.loads(string)
            elif key == name:
                return json.loads(string)
        depth += (mark in ("[", "{")) - (mark in ("]", "}")) if mark else 0
    return None


def json_string(name: str):
    """A column function: :func:`string_under` ``name`` for every text, in batches; NULL has none."""
    @F.pandas_udf(T.BinaryType())
    def string(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else string_under(t, name))

    return string


def normalize_name(name: str) -> str:
    """Unicode NFKC, then full case folding, then trimming of surrounding white space
    (the no-break space included)."""
    return unicodedata.normalize("NFKC", name).casefold().strip()


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_name`; NULL stays NULL."""
    return names.map(lambda n: None if n is None else normalize_name(n))


def fixed5(value: Column) -> Column:
    """A decimal measure as text with exactly five decimals, a leading minus when negative
    and no digit grouping; NULL stays NULL."""
    return value.cast("decimal(38,5)").cast("string")


def trimmed(value: Column) -> Column:
    """Strip surrounding white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")
