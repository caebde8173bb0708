"""Address and network text to comparable bit strings.

An address becomes its family (4 or 6) and a 32- or 128-character string of
'0'/'1'. A network 'a/n' becomes the first n bits of 'a'; text without '/' is
a full-length prefix. Invalid text (octet above 255, bad group, trailing
remark, bad length) yields NULL bits and so matches nothing. Prefix strings
let containment be an equi-join instead of a nested-loop range join.

Intermediate values are bound once with ``let`` (a one-element
``transform``), so the expressions stay compact even after Catalyst inlines
them into pushed-down filters and join keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers with a leading zero are refused: some programs read them as octal.
_V4 = r"^(?:(?:0|[1-9]\d{0,2})(?:\.(?!\z)|\z)){4}\z"
_V4_TAIL = r"^(.*:)(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\z"
_HEX_GROUP = r"^[0-9a-f]{1,4}\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def family(text: Column) -> Column:
    """6 when the text contains ':', else 4."""
    return F.when(text.contains(":"), F.lit(6)).otherwise(F.lit(4))


def _octets(dotted: Column) -> Column:
    """Four octet values of dotted text, or NULL unless it is a valid IPv4 address."""
    parsed = F.when(dotted.rlike(_V4), F.transform(F.split(dotted, r"\."), lambda o: o.cast("int")))
    return let(parsed, lambda o: F.when(F.forall(o, lambda x: x <= 255), o))


def ipv4_bits(text: Column) -> Column:
    """32-character bit string of a dotted IPv4 address, or NULL.

    Written without lambdas so it stays in generated code: most addresses
    are IPv4, and this is evaluated once per distinct address.
    """
    parts = F.split(text, r"\.")
    octets = [F.element_at(parts, i).cast("int") for i in range(1, 5)]
    valid = text.rlike(_V4)
    for o in octets:
        valid = valid & (o <= 255)
    bits = F.concat(*[F.lpad(F.bin(o.cast("long")), 8, "0") for o in octets])
    return F.when(valid, bits)


def _groups(hexed: Column) -> Column:
    """The eight hex groups of IPv6 text with '::' expanded, or NULL."""
    def split_halves(halves: Column) -> Column:
        def side(part: Column) -> Column:
            return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":", -1))

        def expand(left: Column) -> Column:
            def with_right(right: Column) -> Column:
                n_given = F.size(left) + F.size(right)
                return F.when(n_given <= 7, F.concat(
                    left, F.array_repeat(F.lit("0"), F.lit(8) - n_given), right))
            return let(side(F.try_element_at(halves, F.lit(2))), with_right)

        plain = F.split(hexed, ":", -1)
        return (F.when(F.size(halves) == 2, let(side(F.element_at(halves, 1)), expand))
                .when((F.size(halves) == 1) & (F.size(plain) == 8), plain))
    return let(F.split(hexed, "::", -1), split_halves)


def ipv6_bits(text: Column) -> Column:
    """128-character bit string of an IPv6 address, or NULL.

    Handles '::' compression and an embedded dotted IPv4 tail
    ('::ffff:10.1.2.3'); hex digits may be of either case.
    """
    def with_s(s: Column) -> Column:
        def with_tail(tail: Column) -> Column:
            def tail_as_hex(o: Column) -> Column:
                hi = F.lower(F.hex(F.element_at(o, 1) * 256 + F.element_at(o, 2)))
                lo = F.lower(F.hex(F.element_at(o, 3) * 256 + F.element_at(o, 4)))
                return F.concat(F.regexp_extract(s, _V4_TAIL, 1), hi, F.lit(":"), lo)
            return F.when(tail == "", s).otherwise(let(_octets(tail), tail_as_hex))

        def with_hexed(hexed: Column) -> Column:
            def with_groups(groups: Column) -> Column:
                ok = hexed.rlike(r"^[0-9a-f:]+\z") & F.forall(groups, lambda g: g.rlike(_HEX_GROUP))
                return F.when(ok, F.array_join(
                    F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), ""))
            return let(_groups(hexed), with_groups)

        return let(let(F.regexp_extract(s, _V4_TAIL, 2), with_tail), with_hexed)
    return let(F.lower(text), with_s)


def address_bits(text: Column) -> Column:
    """Bit string of an address of either family, or NULL when invalid."""
    return F.when(text.contains(":"), ipv6_bits(text)).otherwise(ipv4_bits(text))


def network_struct(entry: Column) -> Column:
    """struct(family, prefix_len, prefix) of a network entry; NULL fields if invalid."""
    has_len = entry.contains("/")
    addr = F.when(has_len, F.substring_index(entry, "/", 1)).otherwise(entry)

    def with_addr(a: Column) -> Column:
        fam = family(a)
        full = F.when(fam == 6, F.lit(128)).otherwise(F.lit(32))
        after = F.substr(entry, F.instr(entry, "/") + 1)
        plen = F.when(~has_len, full).when(after.rlike(r"^\d{1,3}\z"), after.cast("int"))

        def with_parts(parts: Column) -> Column:
            bits, n = parts["bits"], parts["n"]
            valid = bits.isNotNull() & n.isNotNull() & (n <= full)
            return F.struct(fam.alias("family"), F.when(valid, n).alias("prefix_len"),
                            F.when(valid, F.substring(bits, F.lit(1), n)).alias("prefix"))
        return let(F.struct(address_bits(a).alias("bits"), plen.alias("n")), with_parts)
    return let(addr, with_addr)
