"""Find secrets in texts, also inside encoded parts.

A worklist starts with the text itself. Every layer is scanned, then its
encoded parts (URL and Unicode escapes, base64, compressed data) are unwrapped
into new layers, until nothing new appears; a layer seen before at the same
place is not taken up again, so data that decodes to itself ends too. What is
found in a layer is reported where it lies in the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tourlake.llm import words

KINDS = ("assign", "access", "hex")
#: Patterns of each kind, with the group whose length counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: A text without any of these has no secret and no encoded part (for a linear-time engine).
SUSPECT = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
           r"|%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|&#|[A-Za-z0-9+/_-]{15}")

_HEX_RUN = re.compile(r"[0-9a-f]{32,}")
_ESCAPES = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<unicode>(?:\\u[0-9A-Fa-f]{4})+)|(?P<byte>(?:\\x[0-9A-Fa-f]{2})+)"
    r"|&#(?:x(?P<hexref>[0-9A-Fa-f]{1,6})|(?P<ref>[0-9]{1,7}));")
#: The shortest secret (32 equal digits, compressed) takes 15 characters.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{15,}={0,2}")
#: Full base64 lines of one length, as encoders wrap them, and a shorter last one.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{60})(?:" + "|".join(
    rf"[A-Za-z0-9+/]{{{n}}}(?=\r?\n)(?:\r?\n[ \t]*[A-Za-z0-9+/]{{{n}}}(?![A-Za-z0-9+/]))*"
    rf"(?:\r?\n[ \t]*(?P<last{n}>[A-Za-z0-9+/]{{1,{n - 1}}}(?![A-Za-z0-9+/])))?" for n in range(60, 77, 4)) + ")={0,2}")
#: Line ends that no encoded part continues over.
_BREAK = re.compile(r"(?<![A-Za-z0-9+/_%\\-]{40})(?<![A-Za-z0-9+/_%\\-]{40}\r)\n")
#: Decompressed data is read in pieces of this size, so that a few bytes can't fill a task.
PIECE = 4 << 20
#: A piece grows to this size while it has no line end to cut at; then the next one overlaps it by ``PIECE``.
MAX_PIECE = 64 << 20
_GZIP, _ZLIB = (b"\x1f\x8b",), (b"x\x01", b"x\x5e", b"x\x9c", b"x\xda")


@dataclass
class Layer:
    text: str
    starts: np.ndarray | None = None  # where each character lies in the original text; None: at its own place
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def key(self) -> bytes:
        """Equal for equal texts at the same place."""
        digest = hashlib.blake2b(self.text.encode("utf-8", "surrogatepass"))
        for places in (self.starts, self.ends):
            if places is not None:
                digest.update((places[:1] if places.strides == (0,) else places).tobytes())
        return digest.digest()


def find(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets of one layer: leftmost matches of each kind, those too short left out."""
    for kind, (pattern, group, least) in PATTERNS.items():
        # A hexadecimal match is always a whole run, so short runs need not be looked at.
        for match in (_HEX_RUN if kind == "hex" else pattern).finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def _inflate(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Decompressed data of all members in a row, up to where it ends or is damaged."""
    engine = zlib.decompressobj(47)
    for data in pieces:
        more = True
        while more:
            try:
                out = engine.decompress(data, PIECE)
            except zlib.error:
                return
            if out:
                yield out
            data = engine.unconsumed_tail
            if engine.eof:
                data = engine.unused_data
                if data and not data.startswith(_GZIP):
                    return
                engine = zlib.decompressobj(47)
            more = bool(data) or len(out) == PIECE


def _unfold(data: bytes) -> Iterator[str] | None:
    """Text of gzip or zlib data, decompressed as often as it is compressed; None if it isn't.

    The text comes in pieces that end where no secret or encoded part goes on.
    """
    seen, folded, first, rest = set(), False, data, iter(())
    while first.startswith(_GZIP + _ZLIB) and first not in seen:
        seen.add(first)
        inner = _inflate(chain([first], rest))
        if (head := next(inner, None)) is None:
            break
        folded, first, rest = True, head, inner
    return _pieces(chain([first], rest)) if folded else None


def _pieces(data: Iterable[bytes]) -> Iterator[str]:
    decoder, text = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for part in data:
        text += decoder.decode(part)
        if len(text) < PIECE:
            continue
        cut = text.rfind("\n")
        while cut > 0 and not _BREAK.match(text, cut):
            cut = text.rfind("\n", 0, cut)
        if cut > 0:
            yield text[:cut]
            text = text[cut:]
        elif len(text) >= MAX_PIECE:
            yield text
            text = text[-PIECE:]
    yield text + decoder.decode(b"", True)


def _unfolded(layer: Layer, data: bytes, start: int, end: int) -> Iterator[Layer] | None:
    """Layers of compressed data that lies from ``start`` to ``end``; None if it isn't compressed."""
    texts = _unfold(data)
    if texts is None:
        return None
    first, last = layer.span(start, end)
    return (Layer(t, np.broadcast_to(np.int64(first), len(t)), np.broadcast_to(np.int64(last), len(t))) for t in texts if t)


def _escaped_bytes(match: re.Match) -> bytes:
    return bytes.fromhex(match.group().replace("%", "").replace("\\x", ""))


def _decoded(match: re.Match) -> str:
    """The characters that a run of escapes stands for."""
    if match["url"] or match["byte"]:
        return _escaped_bytes(match).decode("utf-8", "replace")
    if match["unicode"]:
        return bytes.fromhex(match.group().replace("\\u", "")).decode("utf-16-be", "replace")
    number = int(match["hexref"], 16) if match["hexref"] else int(match["ref"])
    return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else "�"


def _unescape(layer: Layer, line_start: int, line: str) -> Layer | None:
    """A line, or several that an encoded part may continue over, with the escapes replaced."""
    texts, starts, ends, at = [], [], [], 0
    place = lambda a, b: (np.arange(a, b) + line_start, np.arange(a, b) + line_start + 1)
    for match in _ESCAPES.finditer(line):
        decoded, (a, b) = _decoded(match), match.span()
        plain = place(at, a)
        if decoded and (b - a) % len(decoded) == 0:  # every character has an escape of its own
            step = (b - a) // len(decoded)
            first = np.arange(a, b, step) + line_start
            coded = first, first + step
        else:
            coded = np.full(len(decoded), a + line_start), np.full(len(decoded), b + line_start)
        texts += line[at:a], decoded
        starts += plain[0], coded[0]
        ends += plain[1], coded[1]
        at = b
    if not texts:
        return None
    plain = place(at, len(line))
    first = np.concatenate([*starts, plain[0]]).astype(np.int64)
    last = np.concatenate([*ends, plain[1]]).astype(np.int64)
    if layer.starts is not None:
        first, last = layer.starts[first], layer.ends[last - 1]
    return Layer("".join([*texts, line[at:]]), first, last)


def _unbase64(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """The text in a base64 run, which may have line breaks, if it holds one."""
    run = layer.text[start:end].rstrip("=")
    places = None
    if "\n" in run:
        places = np.fromiter((m.start() for m in re.finditer(r"\S", run)), np.int64) + start
        run = "".join(run.split())
    run = run.replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4))
        unfolded = _unfolded(layer, data, start, end)
        if unfolded is not None:
            yield from unfolded
            return
        text = data.decode("utf-8")
    except (binascii.Error, ValueError):
        return
    if not text or not text.replace("\n", " ").replace("\r", " ").replace("\t", " ").isprintable():
        return
    sizes = np.fromiter((len(c.encode()) for c in text), np.int64, len(text))
    after = np.cumsum(sizes)
    first, last = (after - sizes) * 4 // 3, -(-after * 4 // 3)
    if places is None:
        first, last = start + first, np.minimum(start + last, end)
    else:
        first, last = places[first], places[np.minimum(last, len(places)) - 1] + 1
    if layer.starts is not None:
        first, last = layer.starts[first], layer.ends[last - 1]
    yield Layer(text, first, last)


def _unwrapped(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """The text in base64 lines; the last line may be other text that happens to follow."""
    last = match.lastgroup and match.start(match.lastgroup)
    for end in (match.end(), last and len(layer.text[:last].rstrip())):
        found = False
        for new in _unbase64(layer, match.start(), end) if end else ():
            found = True
            yield new
        if found:
            return


def _encoded(layer: Layer) -> Iterator[Layer]:
    """What the encoded parts of a layer hold."""
    begin = 0
    for lines in _BREAK.split(layer.text) if _ESCAPES.search(layer.text) else ():
        new = _unescape(layer, begin, lines)
        if new is not None:
            yield new
            for match in _ESCAPES.finditer(lines):
                if match["url"] or match["byte"]:
                    yield from _unfolded(layer, _escaped_bytes(match), begin + match.start(), begin + match.end()) or ()
        begin += len(lines) + 1
    for match in _WRAPPED.finditer(layer.text):
        if "\n" in match.group():
            yield from _unwrapped(layer, match)
    # Lines are read on their own too, as each may be a value of its own.
    for match in _BASE64.finditer(layer.text):
        yield from _unbase64(layer, *match.span())


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets of the text itself, and those of all its layers; each (kind, start, end) by start, then kind."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    plain = sorted(find(text), key=order)
    spans, seen, work = set(plain), set(), [_encoded(Layer(text))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (key := layer.key()) not in seen:
            seen.add(key)
            spans.update((kind, *layer.span(a, b)) for kind, a, b in find(layer.text))
            work.append(_encoded(layer))
    return plain, sorted(spans, key=order)


def secrets(text: Column | str) -> Column:
    """Struct of ``plain`` and ``spans`` for each whole text: arrays of (kind, start, end) in code points.

    ``plain`` are the secrets of the text as it stands, ``spans`` also has those
    of its encoded parts. Null and empty texts have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = "array<struct<kind: string, start: long, end: long>>"

    @F.arrow_udf(f"struct<plain: {kind}, spans: {kind}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            plain, spans = [], []
            for piece in words.slices([pa.RecordBatch.from_arrays([column], ["text"])], "text"):
                texts = words.text_column(piece, "text")
                suspect = pc.match_substring_regex(texts, SUSPECT).to_pylist()
                for value, look in zip(texts, suspect, strict=True):
                    own, everywhere = scan(value.as_py()) if look else ([], [])
                    plain.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                    spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in everywhere])
            arrays = [pa.array(x, pa.list_(span)) for x in (plain, spans)]
            yield pa.StructArray.from_arrays(arrays, ["plain", "spans"])

    return run(text)
