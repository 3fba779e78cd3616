"""Cleaning of the feed's free-text station descriptors.

Feed names look like ``NNNNN - LABEL`` and addresses like
``STREET - POSTCODE TOWN``, but real feeds break both forms: missing or extra
parts, stray blanks, one-value positions. Every expression here returns null
rather than failing on such text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Separator between the parts of a station name or address.
PART_SEPARATOR = " - "
#: Separator between latitude and longitude in a position.
POSITION_SEPARATOR = ", "
#: Postal codes outside this inclusive range are treated as unknown.
POSTAL_CODE_RANGE = (75000, 100000)
#: Department whose postal code is kept as is; other departments replace it.
HOME_DEPARTMENT = 75

# A word is a run of letters and digits; an apostrophe between two letters
# joins the runs on both sides ("l'étang" is one word). Any other character
# is a token of its own, so joining all tokens gives back the original text.
_WORD_OR_CHAR = r"(?s)[\p{L}\p{N}]+(?:(?<=\p{L})'(?=\p{L})[\p{L}\p{N}]+)*|."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    return r"\Q" + sep + r"\E"


def parts(text, sep: str = PART_SEPARATOR) -> Column:
    """Split at each ``sep``, after removing one trailing ``sep``."""
    trimmed = F.regexp_replace(_col(text), _quoted(sep) + r"\z", "")
    return F.split(trimmed, _quoted(sep), -1)


def second_part(text, sep: str = PART_SEPARATOR) -> Column:
    """The second part of ``text``; the first when there is only one."""
    p = parts(text, sep)
    return F.when(F.size(p) > 1, F.get(p, 1)).otherwise(F.get(p, 0))


def title_case(text) -> Column:
    """Lower-case, then upper-case the first character of every word.

    Words are runs of letters and digits, an apostrophe between letters
    joining them; blanks and punctuation are kept, so
    ``SAINT-ÉLOI (NORD)`` becomes ``Saint-Éloi (Nord)``.
    """
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(_WORD_OR_CHAR), 0)
    capitalised = F.transform(
        tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.array_join(capitalised, "")


def display_name(name) -> Column:
    """Station display name: the label part of ``NNNNN - LABEL``, title-cased."""
    return title_case(second_part(name))


def position_part(position, index: int) -> Column:
    """Part ``index`` (0 for latitude, 1 for longitude) of a position, as a double."""
    return F.get(F.split(_col(position), _quoted(POSITION_SEPARATOR), -1), index).try_cast("double")


def commune(address) -> Column:
    """Town part of an address, postcode included: its second part."""
    return second_part(address)


def raw_postal_code(commune_text) -> Column:
    """The commune's text before its first blank, if all digits and in range."""
    head = F.substring_index(_col(commune_text), " ", 1)
    code = F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))
    low, high = POSTAL_CODE_RANGE
    return F.when(code.between(low, high), code)


def department(code) -> Column:
    """The first two digits of a postal code."""
    return F.substring(_col(code).cast("string"), 1, 2).cast("int")


def postal_zone(code, dep) -> Column:
    """The postal code inside the home department, the department elsewhere."""
    dep = _col(dep)
    return F.when(dep.isNotNull() & (dep != HOME_DEPARTMENT), dep).otherwise(_col(code))
