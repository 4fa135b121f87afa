"""Column expressions for IPv4 and MAC addresses.

IPv4 addresses are represented as integers, and address ranges (spans) as inclusive ``(lo, hi)`` structs.
Malformed input, including IPv6, returns null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    concat_ws,
    exists,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from fleetlens.functions.arrays import (
    ColumnOrName,
    built_once,
    to_column,
    items,
    let,
    total,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PADDED_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"

IP_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
PADDED_IP_PATTERN = rf"\A{_PADDED_OCTET}(?:\.{_PADDED_OCTET}){{3}}\z"
CIDR_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}/(?:3[0-2]|[12]\d|[1-9])\z"
PLAIN_MAC_PATTERN = rf"\A{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}\z"
# Six colon- or dash-separated groups, three dot-separated groups, or twelve hex digits without separators.
ANY_MAC_PATTERN = (
    rf"\A(?:{_HEX}{{1,2}}([:-]){_HEX}{{1,2}}(?:\1{_HEX}{{1,2}}){{4}}"
    rf"|{_HEX}{{4}}(?:\.{_HEX}{{4}}){{2}}|{_HEX}{{12}})\z"
)

MAX_IPV4_ADDRESS = 2**32 - 1


def span(lo: Column, hi: Column) -> Column:
    return struct(lo.alias("lo"), hi.alias("hi"))


def span_size(stretch: ColumnOrName) -> Column:
    return to_column(stretch)["hi"] - to_column(stretch)["lo"] + 1


def in_span(address: ColumnOrName, stretch: ColumnOrName) -> Column:
    return to_column(address).between(
        to_column(stretch)["lo"], to_column(stretch)["hi"]
    )


def in_any_span(address: ColumnOrName, spans: ColumnOrName) -> Column:
    return exists(spans, lambda stretch: in_span(address, stretch))


def _dotted_to_number(dotted_ip: Column) -> Column:
    octets = split(dotted_ip, r"\.").cast("array<bigint>")
    return aggregate(
        octets, lit(0).cast("bigint"), lambda number, octet: number * 256 + octet
    )


@built_once
def ip_number(text: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer. Leading zeros are invalid."""
    text = to_column(text)
    return when(text.rlike(IP_PATTERN), _dotted_to_number(text))


@built_once
def ip_text(number: ColumnOrName) -> Column:
    number = to_column(number)
    octets = (
        shiftright(number, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    )
    return when(number.isNotNull(), concat_ws(".", *octets))


def prefix_length(cidr: ColumnOrName) -> Column:
    return when(
        to_column(cidr).rlike(CIDR_PATTERN), substring_index(cidr, "/", -1).cast("int")
    )


@built_once
def cidr_span(cidr: ColumnOrName) -> Column:
    """Return the span of a CIDR block with a prefix length of 1 to 32. Host bits are ignored."""
    cidr = to_column(cidr)
    size = F.pow(2, 32 - substring_index(cidr, "/", -1).cast("int")).cast("bigint")
    network_address = _dotted_to_number(substring_index(cidr, "/", 1)).bitwiseAND(-size)
    return when(
        cidr.rlike(CIDR_PATTERN),
        let(network_address, lambda lo: span(lo, lo + size - 1)),
    )


def netmask(subnet: ColumnOrName) -> Column:
    """Return the dotted-decimal netmask for the span of a CIDR block."""
    return ip_text(MAX_IPV4_ADDRESS + 1 - span_size(subnet))


@built_once
def range_spans(ranges: ColumnOrName) -> Column:
    """Convert ``(first, last)`` string ranges to spans. Malformed or reversed ranges become null elements."""
    spans = transform(
        ranges,
        lambda bounds: span(ip_number(bounds["first"]), ip_number(bounds["last"])),
    )
    return transform(
        spans, lambda stretch: when(stretch["lo"] <= stretch["hi"], stretch)
    )


def merge_spans(spans: ColumnOrName) -> Column:
    """Merge overlapping and adjacent spans, and return them in ascending order."""

    def merge_next(merged: Column, stretch: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        combined = span(last["lo"], greatest(last["hi"], stretch["hi"]))
        extended = array_append(F.slice(merged, 1, F.size(merged) - 1), combined)
        return when(stretch["lo"] <= last["hi"] + 1, extended).otherwise(
            array_append(merged, stretch)
        )

    empty_spans = array().cast("array<struct<lo: bigint, hi: bigint>>")
    return aggregate(sort_array(items(spans)), empty_spans, merge_next)


def complement_spans(merged_spans: ColumnOrName) -> Column:
    """Return the complement of merged spans within ``[-1, MAX_IPV4_ADDRESS + 1]``."""
    starts = array_prepend(
        transform(to_column(merged_spans)["hi"], lambda hi: hi + 1),
        lit(-1).cast("bigint"),
    )
    ends = array_append(
        transform(to_column(merged_spans)["lo"], lambda lo: lo - 1),
        lit(MAX_IPV4_ADDRESS + 1),
    )
    return zip_with(starts, ends, span)


def count_addresses_below(address: Column, merged_spans: ColumnOrName) -> Column:
    """Count the addresses below ``address`` in merged spans, which gives its zero-based index among them."""
    return total(
        transform(
            merged_spans,
            lambda s: greatest(least(address, s["hi"] + 1) - s["lo"], lit(0)),
        )
    )


def address_at_index(index: Column, merged_spans: ColumnOrName) -> Column:
    """Return the address at a zero-based ``index`` within merged spans."""

    def skip_gap(address: Column, gap: Column) -> Column:
        return when(address >= gap["lo"], address + span_size(gap)).otherwise(address)

    return aggregate(complement_spans(merged_spans), index - 1, skip_gap)


def canonical_mac(text: ColumnOrName) -> Column:
    """Normalize a MAC address in any common format to six lowercase, colon-separated hex pairs."""
    padded = regexp_replace(lower(text), r"\b(\w)\b", "0$1")
    normalized = regexp_replace(translate(padded, ":-.", ""), "(..)(?=.)", "$1:")
    return when(to_column(text).rlike(ANY_MAC_PATTERN), normalized)
