"""Finding and masking secrets in texts, with built-in functions only."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms, in report order: (kind, pattern, group whose length counts, least length).
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Characters in the sliding window, which is also the least length of a candidate string.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Character classes, narrowest first: (all characters of a window, its least entropy in bits).
#: Random strings reach about 3.4 bits for hexadecimal digits, 3.8 for letters of one case with digits and 4.1 for all.
CLASSES = (("0123456789abcdefABCDEF", 3.0), (string.digits + string.ascii_uppercase, 3.7), (string.digits + string.ascii_lowercase, 3.5))
LEAST_BITS = 3.8
#: For each ASCII character one number of four bytes: whether it is outside each class, and whether it is a digit.
TRAITS = [sum((chr(code) not in chars) << 8 * place for place, (chars, _) in enumerate(CLASSES)) + (chr(code) in string.digits) * (1 << 24)
          for code in range(128)]
#: Parts that are no secrets, with their lengths: UUIDs, and rulers or samples. What is beside them is judged by itself.
ALLOWED = ((r"(?i)(?<![a-z0-9])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![a-z0-9])", 36), (r"(?i)example", 7), (r"(?i)0123456789|abcdefghij", 10))
#: Candidates of plain words and numbers only are no secrets either.
PLAIN_PART = r"(?<![A-Za-z0-9])(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]+)(?![A-Za-z0-9])"
ENTROPY = "entropy"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches whose places are worked out together, so that the time for a text grows in line with its matches.
BLOCK = 256


def _no_spans() -> Column:
    return F.array().cast(SPANS)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _by_block(items: Column, use: Callable[[Column], Column]) -> Column:
    """Array of ``use(block)`` for all blocks of up to ``BLOCK`` neighbouring items."""
    return _once(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")),
        lambda number: use(F.slice(all_items, number * BLOCK + 1, BLOCK))))


def _with_places(items: Column, item_type: str, onward: Callable[[Column, Column], Column]) -> Column:
    """The items with the place ``at`` reached before each; ``onward(at, item)`` is the place after it.

    Adding to an array copies it. So places are gathered by block, and the blocks put together at the end.
    """
    placed = f"array<struct<at:int,item:{item_type}>>"

    def state(at: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"))

    def step(before: Column, item: Column) -> Column:
        here = F.struct(before["at"].alias("at"), item.alias("item"))
        return state(onward(before["at"], item), F.array_append(before["found"], here))

    def block_step(before: Column, block: Column) -> Column:
        within = F.aggregate(block, state(before["at"], F.array().cast(placed)), step)
        return _once(within, lambda after: state(after["at"], F.array_append(before["found"], after["found"])))

    return F.aggregate(_by_block(items, lambda block: block), state(F.lit(0), F.array().cast(f"array<{placed}>")), block_step,
                       lambda last: F.flatten(last["found"]))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, as structs of ``start`` and ``hit``.

    Splitting at the pattern gives the stretches between the matches, and so their places.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    # The stretch after the last match has no match beside it.
    placed = _with_places(F.filter(pairs, lambda pair: pair["hit"].isNotNull()), "struct<gap:string,hit:string>",
                          lambda at, pair: at + F.length(pair["gap"]) + F.length(pair["hit"]))
    return F.transform(placed, lambda m: F.struct((m["at"] + F.length(m["item"]["gap"])).alias("start"), m["item"]["hit"].alias("hit")))


def _stretches(text: Column, spans: Column) -> Column:
    """For each span in order: the text ``before`` it that no span covers, whether it ``opens`` a covered part, and the ``width`` it adds.

    A last entry holds the text after all spans. Each block is cut from the text first, as finding a place
    in a text takes time by its length.
    """
    last = F.struct(F.length(text).alias("start"), F.lit(None).cast("int").alias("rank"), F.length(text).alias("end"), F.lit(None).cast("string").alias("kind"))
    placed = _with_places(F.concat(F.array_sort(spans), F.array(last).cast(SPANS)), SPANS[6:-1], lambda at, span: F.greatest(at, span["end"]))

    def cut(block: Column) -> Column:
        base, end = F.get(block, F.lit(0))["at"], F.array_max(F.transform(block, lambda m: F.greatest(m["at"], m["item"]["start"])))
        return _once(F.struct(base.alias("base"), F.substr(text, base + 1, end - base).alias("text")), lambda part: F.transform(block, lambda m: F.struct(
            F.substr(part["text"], m["at"] - part["base"] + 1, F.greatest(F.lit(0), m["item"]["start"] - m["at"])).alias("before"),
            (m["item"]["start"] >= m["at"]).alias("opens"),
            (F.greatest(m["at"], m["item"]["end"]) - F.greatest(m["at"], m["item"]["start"])).alias("width"))))

    return F.flatten(_by_block(placed, cut))


def _known(text: Column, rank: int) -> Column:
    """Spans of one known form."""
    kind, pattern, group, least = FORMS[rank]
    long_enough = F.filter(_matches(text, pattern), lambda m: F.length(F.regexp_extract(m["hit"], pattern, group)) >= least)
    spans = F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), (m["start"] + F.length(m["hit"])).alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans.cast(SPANS)).otherwise(_no_spans())


def _least_bits(traits: Column) -> Column:
    """Least entropy of a window by the sum of its characters' traits.

    Digits alone count as a plain number, and lower-case letters alone as words; neither has a low level.
    """
    digits = F.shiftright(traits, 24)
    outside = [F.shiftright(traits, 8 * place).bitwiseAND(255) for place in range(len(CLASSES))]
    (_, by_hex), (_, by_upper), (_, by_lower) = CLASSES
    return (F.when(digits == WINDOW, LEAST_BITS).when(outside[0] == 0, by_hex).when(outside[1] == 0, by_upper)
            .when((outside[2] == 0) & (digits > 0), by_lower).otherwise(LEAST_BITS))


def _peak(candidate: Column) -> Column:
    """First start and last end of the windows whose entropy reaches the level of their class; nulls if none does.

    The counts of a window are a string with one character per ASCII character, whose code is the count.
    Each step changes the two counts of the character that enters the window and the one that leaves,
    and the sum of n * log2(n) by just those two. The first window slides in from blanks.
    """
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    table = F.array(*map(F.lit, TRAITS))
    blank = ord(" ")
    codes = F.transform(F.split(candidate, ""), F.ascii)
    earlier = F.concat(F.array_repeat(F.lit(blank), WINDOW), codes)
    moves = F.filter(F.arrays_zip(codes.alias("enters"), earlier.alias("leaves")), lambda move: move["enters"].isNotNull())
    start = F.struct(F.lit("".join(chr(WINDOW * (code == blank)) for code in range(128))).alias("counts"), F.lit(WINDOW * math.log2(WINDOW)).alias("sum"),
                     F.lit(0).alias("end"), F.lit(WINDOW * TRAITS[blank]).alias("traits"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substr(counts, code + 1, F.lit(1)))

    def counted(state: Column, move: Column) -> Column:
        leaves, enters = move["leaves"], move["enters"]
        had = count(state["counts"], leaves)
        others = count(state["counts"], enters) - (leaves == enters).cast("int")
        fewer = F.overlay(state["counts"], F.char(had - 1), leaves + 1, F.lit(1))
        change = F.get(weights, had - 1) - F.get(weights, had) + F.get(weights, others + 1) - F.get(weights, others)
        return F.struct(F.overlay(fewer, F.char(others + 1), enters + 1, F.lit(1)).alias("counts"), (state["sum"] + change).alias("sum"),
                        (state["end"] + 1).alias("end"), (state["traits"] + F.get(table, enters) - F.get(table, leaves)).alias("traits"),
                        state["first"].alias("first"), state["last"].alias("last"))

    def looked(state: Column) -> Column:
        hot = (state["end"] >= WINDOW) & (math.log2(WINDOW) - state["sum"] / WINDOW >= _least_bits(state["traits"]))
        return F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"), state["end"].alias("end"), state["traits"].alias("traits"),
                        F.when(hot & state["first"].isNull(), state["end"] - WINDOW).otherwise(state["first"]).alias("first"),
                        F.when(hot, state["end"]).otherwise(state["last"]).alias("last"))

    return F.aggregate(moves, start, lambda state, move: _once(counted(state, move), looked),
                       lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _random(text: Column) -> Column:
    """Spans of candidate strings that look random and are more than plain words and numbers."""
    odd = F.filter(_matches(text, CANDIDATE), lambda m: F.regexp_replace(m["hit"], PLAIN_PART, "").rlike("[A-Za-z0-9]"))
    peaks = F.transform(odd, lambda m: F.struct(m["start"].alias("start"), _peak(m["hit"]).alias("peak")))
    spans = F.transform(F.filter(peaks, lambda p: p["peak"]["last"].isNotNull()), lambda p: F.struct(
        (p["start"] + p["peak"]["first"]).alias("start"), F.lit(len(FORMS)).alias("rank"),
        (p["start"] + p["peak"]["last"]).alias("end"), F.lit(ENTROPY).alias("kind")))
    return F.when(text.rlike(CANDIDATE), spans.cast(SPANS)).otherwise(_no_spans())


def _unexplained(text: Column, known: Column) -> Column:
    """The text with known spans and allowed parts blanked, so that all other characters keep their places."""
    blanked = F.array_join(F.transform(_stretches(text, known), lambda s: F.concat(s["before"], F.repeat(F.lit(" "), s["width"]))), "")
    rest = F.when(F.size(known) > 0, blanked).otherwise(text)
    for pattern, length in ALLOWED:
        rest = F.regexp_replace(rest, pattern, " " * length)
    return rest


def known_secrets(text: Column) -> Column:
    """Array of the spans with a known form: structs of start, rank, end and kind, sorted.

    Places count characters from 0, the end exclusive. A null text is empty and has none. Spans of
    different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_known(text, rank) for rank in range(len(FORMS)))))


def random_strings(text: Column, known: Column) -> Column:
    """Array of further spans, of kind ``entropy``: strings that look random by their entropy.

    Known spans and parts on the allow-list are cut out first. Candidates are the remaining runs of
    letters, digits and ``+/_=-``. A window slides over each, and its Shannon entropy is held against the
    level of the character class of that window, so that a prefix doesn't hide what follows it.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(CANDIDATE), _once(_unexplained(text, known), _random)).otherwise(_no_spans())


def labels(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``, overlapping ones by a single mask."""
    visible = F.filter(_stretches(text, spans), lambda stretch: stretch["opens"])
    return F.when(F.size(spans) > 0, F.array_join(F.transform(visible, lambda stretch: stretch["before"]), mask)).otherwise(text)
