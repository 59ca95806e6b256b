"""Find credentials in texts, also under layers of encoding, and redact them."""

from __future__ import annotations

import binascii
import codecs
import re
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.runtime import read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_READABLE = re.compile(r"[\x20-\x7e\s\xa0-\ud7ff\ue000-\U0010ffff]*")
#: Readable UTF-8 as long as the shortest run of base64.
_READABLE_BYTES = re.compile(
    rb"(?:[\t-\r\x20-\x7e]|\xc2[\xa0-\xbf]|[\xc3-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}"
)
#: How gzip and zlib data begin in base64.
_PACKED = re.compile(r"H4sI|eJ[w-z]|eN[o-r]|eA[E-H]|eF[4-7]")
#: Base64 characters decoded at a time, a multiple of four.
STEP = 1 << 16
#: Unpacked texts longer than this are scanned in pieces, which overlap.
PIECE, OVERLAP = 4 << 20, 1 << 20
SPAN = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in ``text`` as they are: (kind, start, end) by start, then kind as listed."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def _from_base64(chars: str) -> bytes:
    chars = chars[: len(chars) - (len(chars) % 4 == 1)]
    return binascii.a2b_base64(chars + "=" * (-len(chars) % 4))


def _unpacked(chars: str, at: int) -> Iterator[tuple[bytes, int]]:
    """The content of the gzip or zlib data that starts at ``at`` in base64, and where each part of it ends.

    Reads all members, and damaged data up to the damage.
    """
    stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
    for start in range(at, len(chars), STEP):
        block = data = _from_base64(chars[start : start + STEP])
        while data:
            try:
                content = stream.decompress(data, PIECE)
            except zlib.error:
                return
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
            yield content, min(len(chars), start + -(-(len(block) - len(data)) // 3) * 4)
            if stream.eof:
                stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
    yield stream.flush(), len(chars)


def _pieces(contents: Iterator[bytes]) -> Iterator[str]:
    """The text of ``contents``, in pieces that repeat the end of the one before."""
    decoder, text, is_new = codecs.getincrementaldecoder("utf-8")("replace"), "", False
    for content in contents:
        text, is_new = text + decoder.decode(content), True
        if len(text) >= PIECE:
            yield text
            text, is_new = text[-OVERLAP:], False
    if is_new:
        yield text + decoder.decode(b"", True)


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and _READABLE.fullmatch(text) else None


class _Layer:
    """A decoded text, and the span of the original behind each stretch of it."""

    def __init__(self, text: str, starts: list[int], spans: list[tuple[int, int, bool]]) -> None:
        # spans[i] covers the text from starts[i]: original start, original end, and
        # whether it is a one-to-one copy, inside which offsets carry over.
        self.text, self.starts, self.spans = text, starts, spans

    def original(self, start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, copied = self.spans[i]
        first = a + start - self.starts[i] if copied else a
        b, last, copied = self.spans[j]
        return first, b + end - self.starts[j] if copied else last


def _replaced(layer: _Layer, pattern: re.Pattern, decode) -> _Layer | None:
    """``layer`` with the parts of each match of ``pattern`` that ``decode`` gives, as (start, end, text), in place."""
    parts, starts, spans, at, length = [], [], [], 0, 0

    def add(text: str, start: int, end: int, copied: bool) -> None:
        nonlocal length
        if text:
            if copied:  # keep the finer map of the layer below
                while start < end:
                    i = bisect_right(layer.starts, start) - 1
                    stop = min(end, layer.starts[i + 1] if i + 1 < len(layer.starts) else end)
                    a, b, one_to_one = layer.spans[i]
                    starts.append(length)
                    spans.append((a + start - layer.starts[i], 0, True) if one_to_one else (a, b, False))
                    length += stop - start
                    start = stop
            else:
                starts.append(length)
                spans.append((*layer.original(start, end), False))
                length += len(text)
            parts.append(text)

    for m in pattern.finditer(layer.text):
        for start, end, text in decode(m):
            add(layer.text[at:start], at, start, True)
            add(text, start, end, False)
            at = end
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), True)
    return _Layer("".join(parts), starts, spans)


def _whole(decode):
    """``decode`` for matches that become one text or stay."""
    return lambda m: [] if (text := decode(m)) is None else [(m.start(), m.end(), text)]


def _from_unicode(m: re.Match) -> str | None:
    code = int(m[1], 16)
    return None if 0xD800 <= code < 0xE000 else chr(code)


class _Search:
    """The search of one text and of everything encoded in it."""

    def __init__(self) -> None:
        #: Kinds of secrets by the hash of a piece; a piece inside itself adds nothing.
        self.known: dict[int, set[str]] = {}

    def secrets(self, text: str) -> dict[Span, None]:
        found, seen = dict.fromkeys(plain_secrets(text)), {text}
        work = deque([_Layer(text, [0], [(0, 0, True)])])
        while work:
            layer = work.popleft()

            def from_base64(m: re.Match, layer: _Layer = layer) -> list[tuple[int, int, str]]:
                parts, kinds = self.base64_parts(m)
                found.update(dict.fromkeys((k, *layer.original(a, b)) for a, b, k in kinds))
                return parts

            decoders = (
                ("%", _URL, _whole(lambda m: _readable(unquote_to_bytes(m[0])))),
                ("\\u", _UNICODE, _whole(_from_unicode)),
                ("", _BASE64, from_base64),
                ("\n", _WRAPPED, from_base64),
            )
            for mark, pattern, decode in decoders:
                if mark in layer.text and (new := _replaced(layer, pattern, decode)) and new.text not in seen:
                    seen.add(new.text)
                    found.update(dict.fromkeys((k, *new.original(a, b)) for k, a, b in plain_secrets(new.text)))
                    work.append(new)
        return found

    def base64_parts(self, m: re.Match) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """Texts in a run of base64 characters, and secrets in texts too long to hold: (start, end, text or kind).

        Encoded data may follow a path or a name in the run, so all four alignments
        are tried. Where texts overlap, the longest is right.
        """
        run = m[0].rstrip("=")
        chars = "".join(run.split()).translate({ord("-"): "+", ord("_"): "/"})
        places = None if len(chars) == len(run) else array("Q", (i for i, c in enumerate(run) if not c.isspace()))
        candidates, kinds, at = [], [], 0
        for head in _PACKED.finditer(chars):
            if head.start() >= at:
                ends = [0]
                pieces = _pieces(content for content, ends[0] in _unpacked(chars, head.start()))
                first, second = next(pieces, ""), next(pieces, None)
                if second is not None:
                    kinds += [(head.start(), k) for k in sorted(self.kinds(chain([first, second], pieces)))]
                    kinds = [(*k, ends[0]) if len(k) == 2 else k for k in kinds]
                elif first:
                    candidates.append((head.start(), ends[0], first))
                at = ends[0]
        for shift in range(4):
            for text in _READABLE_BYTES.finditer(_from_base64(chars[shift:])):
                candidates.append((shift + text.start() * 4 // 3, min(len(chars), shift - (-text.end() * 4 // 3)), text[0].decode()))

        def placed(start: int, end: int) -> tuple[int, int]:
            if places:
                start, last = places[start], places[end - 1] + 1
            else:
                last = end
            return m.start() + start, m.end() if end == len(chars) else m.start() + last

        parts: list[tuple[int, int, str]] = []
        for start, end, text in sorted(candidates, key=lambda c: c[0] - c[1]):
            if all(end <= a or start >= b for a, b, _ in parts):
                parts.append((start, end, text))
        return [(*placed(a, b), text) for a, b, text in sorted(parts)], [(*placed(a, b), k) for a, k, b in kinds]

    def kinds(self, pieces: Iterator[str]) -> set[str]:
        """Kinds of the secrets in ``pieces``, all of which are read."""
        found: set[str] = set()
        for piece in pieces:
            if len(found) < len(KINDS):
                key = hash(piece)
                if key not in self.known:
                    self.known[key] = set()
                    self.known[key] = {k for k, _, _ in self.secrets(piece)}
                found |= self.known[key]
        return found


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """``(plain, all)``: the secrets standing in the text, and those with decoded layers added.

    Keeps a worklist of layers. Each one is scanned, and then decoded as URL
    escapes, Unicode escapes and base64 (with gzip or zlib inside, also wrapped over
    lines); every new text joins the list, and one seen before does not, so it ends at
    a fixpoint. A secret found in a layer is reported at the part of the original text
    that encodes it. Long compressed texts are scanned in overlapping pieces.
    """
    text = text or ""
    return plain_secrets(text), sorted(_Search().secrets(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, redact: bool = False, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: plain and all spans in code points, ends exclusive.

    With ``redact``, its field ``text`` is the text with all of them replaced. NULL
    and empty texts have no secrets and stay as they are; every row and column is
    kept, but for an earlier one named like ``column``. Spans found under an encoding may
    lie inside one another.
    """

    @F.pandas_udf(f"plain {SPAN}, spans {SPAN}, text string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, spans = find_secrets(text)
            rows.append((
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in plain],
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                redacted(text, spans) if redact else None,
            ))
        return pd.DataFrame(rows, columns=["plain", "spans", "text"])

    return docs.withColumn(column, scan("text"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: plain ones counted by kind and digested, all listed."""
    found = scan_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
