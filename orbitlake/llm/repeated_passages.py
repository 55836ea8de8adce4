"""Byte passages that occur more than once in the corpus, found by sorting suffixes, and removed."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.tables import row_groups, stored
from orbitlake.llm.words import MIX, mix

LENGTH = 200
GRAM = 16
#: Places that a GRAM can take in a passage.
PLACES = LENGTH - GRAM + 1
#: Text sorted at once.
CHUNK = 4_000_000
#: Bytes that one group may hold. Larger ones are split by a longer key, see ``pieces``.
CROWD = 1_000_000
#: Passages in a piece, in the first and second splitting. A piece of one passage is equal to all others in its group, so that two are enough.
WIDTHS = (32, 1)


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The ``best`` (minimum or maximum) of each ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _grams(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    words = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):
        words = words[:-shift] | words[shift:] << np.uint64(8 * shift)
    return mix(words[:-8] * MIX + words[8:])


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's passages into stretches that share their smallest gram hash.

    Returns the hashes, the first passage and the number of passages of each stretch, and whether its hash comes twice in the
    text. Equal passages have equal hashes wherever they stand, so they meet in one group.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 4
    grams = _grams(data)
    least = _slide(grams, PLACES, np.minimum)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint64), least, np.zeros(PLACES - 1, np.uint64)])
    anchors = np.sort(grams[_slide(padded, PLACES, np.maximum) == grams])
    twice = np.isin(least[starts], anchors[1:][anchors[1:] == anchors[:-1]])
    return least[starts], starts, np.diff(np.append(starts, len(least))), twice


def _find_stretches(batches):
    for batch in batches:
        parts = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = (text or "").encode("utf-8", "surrogatepass")
            group, start, count, twice = stretches(data)
            form = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist())]
            if form and key is not None:
                parts.append((group.view(np.int64), np.array(form, np.uint64).view(np.int64), np.full(len(form), key), start, count, twice + 1))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts), [pa.int64()] * 3 + [pa.int32()] * 3)],
                                             names=["place", "form", "id", "start", "count", "times"])


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place as a number that sorts like them; behind the text stand zeros."""
    words = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        words = words[:-shift] << np.uint64(8 * shift) | words[shift:]
    return words


def _sort_directly(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first LENGTH bytes, 8 bytes at a time; only those still tied are looked at again."""
    order = places[np.argsort(words[places])]
    fresh = np.append(True, words[order[1:]] != words[order[:-1]])[:len(order)]
    for k in range(8, LENGTH, 8):
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        group, part = np.cumsum(fresh)[tied], order[tied]
        value = words[part + k]
        rank = np.lexsort((value, group))
        order[tied], value = part[rank], value[rank]
        fresh[tied[1:]] |= value[1:] != value[:-1]
    return order


def sort_suffixes(text: np.ndarray, words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` suffixes of ``text`` in the order of their first LENGTH bytes, by two-stage sorting.

    Only suffixes smaller than their successors are sorted directly. A larger one stands in the bucket of its first
    byte in the order of its successor, so one scan over the buckets puts all of them in place.
    """
    step = np.flatnonzero(text[1:] != text[:-1])
    change = np.minimum(np.searchsorted(step, np.arange(len(text))), len(step) - 1)
    smaller = text[step[change]] < text[np.minimum(step[change] + 1, len(text) - 1)]
    smaller[-1] = True  # the end of the text comes before all else, and puts a last run of larger suffixes in place
    following = np.flatnonzero(smaller)
    # A larger suffix is put in place by its successor, so all up to the next smaller one take part.
    last = following[np.minimum(np.searchsorted(following, np.flatnonzero(wanted)), len(following) - 1)]
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(wanted), 1)
    np.add.at(edges, np.maximum(last, np.flatnonzero(wanted)) + 1, -1)
    taking_part = np.cumsum(edges)[:-1] > 0
    raw = text.tobytes()
    direct = _sort_directly(words, np.flatnonzero(taking_part & smaller))
    sorted_part = [x.tolist() for x in np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))]
    buckets: list[list[int]] = [[] for _ in range(256)]
    induced = (taking_part & ~smaller).tobytes()
    for byte in range(256):
        for source in (buckets[byte], sorted_part[byte]):
            for i in source:  # the first list grows while it's read
                if i and induced[i - 1]:
                    buckets[raw[i - 1]].append(i - 1)
    order = np.array([i for pair in zip(buckets, sorted_part) for part in pair for i in part], np.int64)
    return order[wanted[order]]


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The common prefix of each suffix with the one before it in ``order``, in steps of 8 bytes up to LENGTH; 0 for the first."""
    common, alike = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for k in range(0, LENGTH, 8):
        alike = alike[words[order[alike] + k] == words[order[alike - 1] + k]]
        common[alike] += 8
    return common


def repeated_starts(segments: list[bytes], times: list[int]) -> list[np.ndarray]:
    """For each segment, the passages in it that also start elsewhere: in any segment, or in a copy of it if it has ``times`` > 1."""
    sizes = np.array([len(s) for s in segments])
    first = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(segments) + b"\0", np.uint8)
    wanted = np.zeros(len(text), bool)
    for a, n in zip(first, sizes):
        wanted[a:a + n - LENGTH + 1] = True
    words = _words(text)
    order = sort_suffixes(text, words, wanted)
    alike = common_prefixes(words, order) >= LENGTH
    found = np.zeros(len(text), bool)
    found[order] = alike | np.append(alike[1:], False)
    return [np.flatnonzero(found[a:a + n - LENGTH + 1] | (t > 1)) for a, n, t in zip(first, sizes, times)]


def runs(places: np.ndarray) -> np.ndarray:
    """First and last of each run of consecutive places, one after the other."""
    cut = np.flatnonzero(np.diff(places) > 1)
    return np.stack([places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]], axis=1).ravel() if len(places) else places


def _search(batches):
    held, size = [], 0

    def found():
        rows = pa.concat_tables(held)
        starts = repeated_starts(rows["segment"].to_pylist(), rows["copies"].to_pylist())
        hits = [k for k, s in enumerate(starts) if len(s)]
        kept = rows.select(["place", "form"]).take(hits)
        yield from kept.append_column("passages", pa.array([runs(starts[k]).tolist() for k in hits], pa.list_(pa.int32()))).to_batches()

    for rows in row_groups(batches, "place"):
        held.append(rows)
        size += rows["segment"].nbytes
        if size > CHUNK:
            yield from found()
            held, size = [], 0
    if held:
        yield from found()


def pieces(stretch: bytes, place: int, width: int) -> list[tuple[int, int, int]]:
    """Cut a stretch, whose smallest gram has the hash ``place``, into pieces of at most ``width`` passages: (key, first passage, end).

    Passages of one piece have that gram at neighbouring offsets, so all of them hold the same LENGTH - width + 1 bytes around it.
    These bytes and the offsets make the key. Equal passages have the gram at equal offsets, so they meet again under one key; no two
    passages of one piece are equal. With a ``width`` of 1, each passage is its own key and ``place`` doesn't count.
    """
    gram = number = np.arange(len(stretch) - LENGTH + 1)
    if width > 1:
        grams = np.flatnonzero(_grams(stretch) == np.uint64(place))
        gram = grams[np.searchsorted(grams, number)]
    block = (gram - number) // width
    start = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (block[1:] != block[:-1])))
    held = gram[start] - block[start] * width
    return [(xxhash.xxh3_64_intdigest(stretch[h:h + LENGTH - width + 1], k), a, b)
            for h, k, a, b in zip(held.tolist(), block[start].tolist(), start.tolist(), [*start[1:].tolist(), len(number)])]


def _cut_pieces(width: int):
    def cut(batches):
        for rows in (batch.slice(k, 1024) for batch in batches for k in range(0, len(batch), 1024)):
            out = []
            for place, form, copies, segment in zip(*(rows.column(c).to_pylist() for c in ("place", "form", "copies", "segment"))):
                for key, a, b in pieces(segment, place % 2**64, width):
                    text = segment[a:b + LENGTH - 1]
                    out.append((key, xxhash.xxh3_64_intdigest(text), place, form, a, copies, text))
            if out:
                key, piece, *rest = zip(*out)
                cols = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (key, piece)]
                cols += [pa.array(c, t) for c, t in zip(rest, [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()])]
                yield pa.RecordBatch.from_arrays(cols, names=["place", "form", "of_place", "of_form", "first", "copies", "segment"])
    return cut


def _repeated(segments: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """The runs of passages in each segment that also start elsewhere, found by sorting the suffixes of each group.

    Crowded groups, as around a line that many texts share, are split into groups of pieces first, and equal pieces are folded into one.
    """
    # Once pieces are single passages, a group is one form: small, whatever the limit.
    calm = segments.where("not crowded") if widths else segments
    found = calm.repartition("place").sortWithinPartitions("place").mapInArrow(_search, "place long, form long, passages array<int>")
    crowded = segments.where("crowded")
    if not widths or crowded.isEmpty():
        return found
    cut = stored(crowded.mapInArrow(_cut_pieces(widths[0]), "place long, form long, of_place long, of_form long, first int, copies long, segment binary"), "repeated-passages")
    forms = cut.groupBy("place", "form").agg(F.sum("copies").alias("copies"), F.first("segment").alias("segment"))
    # A group of one piece has no equal passages.
    groups = cut.groupBy("place", "form").agg(F.sum("copies").alias("copies"), F.first(F.octet_length("segment")).alias("size")).groupBy("place").agg(
        F.sum("copies").alias("members"), (F.sum("size") > CROWD).alias("crowded")).where("members > 1").drop("members")
    inner = _repeated(stored(forms.join(groups, "place"), "repeated-passages"), widths[1:])
    back = cut.select("place", "form", "of_place", "of_form", "first").join(inner, ["place", "form"])
    return found.union(back.select("of_place", "of_form", F.transform("passages", lambda k: k + F.col("first"))))


def _cut_out(batches):
    for batch in batches:
        for row in batch.to_pylist():
            data = (row["text"] or "").encode("utf-8", "surrogatepass")
            if row["wanted"]:
                yield pa.RecordBatch.from_pylist([{"place": w["place"], "form": w["form"], "copies": w["copies"], "crowded": w["crowded"], "segment": data[w["start"]:w["start"] + w["count"] + LENGTH - 1]}
                                                  for w in row["wanted"]], schema=SEGMENTS)


SEGMENTS = pa.schema([("place", pa.int64()), ("form", pa.int64()), ("copies", pa.int64()), ("crowded", pa.bool_()), ("segment", pa.binary())])


def _remove(batches):
    for batch in batches:
        out = []
        for key, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, at, removed, count = hashlib.sha256(), 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > at or not count:
                    kept.update(data[at:start])
                    count, at = count + 1, start
                removed, at = removed + max(end - at, 0), max(end, at)
            kept.update(data[at:])
            out.append((key, len(data), removed, count, kept.hexdigest()))
        cols = list(zip(*out)) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, [pa.int64()] * 4 + [pa.string()])], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte spans (id, start, end) of each text that are covered by 200-byte passages which start more than once in the corpus.

    Passages are grouped by the smallest hash of the 16-byte grams in them: equal ones always meet. Stretches of text
    whose group has one member are done with. The others are fetched once for each different form, however many copies there are,
    and their suffixes are sorted. Large groups, as around a line that many texts share, are split by a longer key and sorted in parts. Spans of one text may touch or overlap. Texts are compared as UTF-8 bytes; null and
    short ones have no passage. Ids must be unique; rows without an id are left alone.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    every = texts.mapInArrow(_find_stretches, "place long, form long, id long, start int, count int, times int")
    group = Window.partitionBy("place")
    sized = every.withColumn("members", F.sum("times").over(group)).withColumn("crowded", F.sum(F.col("count") + LENGTH - 1).over(group) > CROWD)
    shared = stored(sized.where("members > 1").drop("members", "times"), "repeated-passages")
    forms = shared.groupBy("place", "form").agg(F.count("*").alias("copies"), F.max("crowded").alias("crowded"), F.min(F.struct("id", "start", "count")).alias("one"))
    wanted = forms.groupBy("one.id").agg(F.collect_list(F.struct("place", "form", "copies", "crowded", "one.start", "one.count")).alias("wanted"))
    segments = texts.join(wanted, "id").mapInArrow(_cut_out, "place long, form long, copies long, crowded boolean, segment binary")
    found = stored(_repeated(stored(segments, "repeated-passages")), "repeated-passages")
    pair = F.explode(F.sequence(F.lit(0), F.size("passages") - 2, F.lit(2)))
    return (shared.drop("crowded").join(found, ["place", "form"]).withColumn("k", pair)
            .select("id", (F.col("start") + F.get("passages", F.col("k"))).alias("start"), (F.col("start") + F.get("passages", F.col("k") + 1) + LENGTH).alias("end")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that ``repeated_spans`` covers; describe each text by n_bytes, n_removed, n_spans and the digest of what is kept."""
    spans = repeated_spans(docs, doc_id, text).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return texts.join(spans, "id", "left").mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", doc_id)
