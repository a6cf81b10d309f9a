"""Column expressions for names, email addresses and message text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Displayed in pages and messages in place of a missing value.
PLACEHOLDER = "---"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def or_placeholder(text: Column | str) -> Column:
    """Replace null with ``---``. Empty strings are left unchanged."""
    return F.coalesce(text, F.lit(PLACEHOLDER))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def printed_name(name: Column | str) -> Column:
    """Uppercase the first character of a name and lowercase the rest. Null becomes ``---``."""
    first_char = F.substr(name, F.lit(1), F.lit(1))
    # Lowercase the whole name before slicing: the lowercase sigma depends on what precedes it.
    rest = F.substr(F.lower(name), F.length(F.lower(first_char)) + 1)
    return or_placeholder(F.concat(F.upper(first_char), rest))


def display_name(preferred_name: Column | str, first_name: Column | str) -> Column:
    """Return the capitalized preferred name, falling back to the first name."""
    return printed_name(
        F.coalesce(F.nullif(preferred_name, F.lit(PLACEHOLDER)), first_name)
    )


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's case and whitespace for matching. Blank names become null."""
    normalized = F.trim(F.regexp_replace(F.lower(name), f"[{WHITE_SPACE}]+", " "))
    return F.nullif(normalized, F.lit(""))


def email_key(email: Column | str) -> Column:
    """Trim and lowercase an email address for matching. Values without an ``@`` become null."""
    return F.when(F.contains(email, F.lit("@")), F.lower(F.trim(email)))


def is_chat_id(slack_id: Column | str) -> Column:
    """Check whether the value has the ``U`` prefix of a Slack user ID."""
    return F.startswith(slack_id, F.lit("U"))


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small config mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_args = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), key)


def format_natural_list(names: Column | str) -> Column:
    """Format an array as ``A``, ``A and B`` or ``A, B, and C``. Empty arrays become null."""
    count = F.size(names)
    all_but_last = F.array_join(F.slice(names, 1, count - 1), ", ")
    return F.when(
        count > 2, F.concat(all_but_last, F.lit(", and "), F.element_at(names, -1))
    ).when(count > 0, F.array_join(names, " and "))


def fill_template(template: str, **fields: Column) -> Column:
    """Substitute columns for a template's ``{name}`` fields. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            if name not in fields:
                raise ValueError(
                    f"{template!r} may only use {sorted(fields)}, not {name!r}"
                )
            parts.append(fields[name])
    return F.concat_ws("", *parts)


def pick_phrase(phrases: Sequence[Column], *keys: Column | str) -> Column:
    """Select a phrase by hashing the keys, so the choice is deterministic across runs."""
    key_hash = F.conv(F.substring(F.md5(F.concat_ws(":", *keys)), 1, 8), 16, 10).cast(
        "bigint"
    )
    return F.get(F.array(*phrases), (key_hash % len(phrases)).cast("int"))
