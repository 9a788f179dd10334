"""Detect and redact credentials in text.

A single Aho-Corasick automaton scans each text once for the keywords of all detectors. A detector's regex runs only
at its keyword hits, anchored at the hit. If the format embeds a checksum, the match must also pass validation.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from tabwright.functions.columns import column
from tabwright.llm.arrays import release_memory

# Alphabets used to encode checksummed tokens.
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "".join(digit for digit in BASE62_ALPHABET if digit not in "0OIl")

_SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# Lowercase the automaton's input and map every hex digit to 0, so that long hex strings also match as a keyword.
_HEX_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of ``keywords``. The named group ``value`` captures the secret.
    """

    kind: str
    keywords: tuple[bytes, ...]
    pattern: bytes
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, value: bytes) -> bool:
        return len(value) >= self.min_length and (
            self.checksum is None or self.checksum(value.decode("latin-1"))
        )


def ends_in_its_crc32(token: str) -> bool:
    """Check that the last six characters are the base62 CRC-32 of the payload between the prefix and the checksum."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62_ALPHABET) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes equal the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58_ALPHABET)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


GENERIC_DETECTORS = (
    Detector(
        "assign",
        (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Detector("access", (b"AKIA",), rb"(?P<value>AKIA[A-Z0-9]+)", min_length=16),
    Detector("hex", (b"0" * 32,), rb"(?P<value>[0-9a-f]+)", min_length=32),
)
# Published formats: GitHub and npm tokens, extended wallet keys (BIP 32) and PEM private keys.
FORMAT_DETECTORS = (
    Detector(
        "service_token",
        (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_", b"npm_"),
        rb"(?P<value>(?:gh[pousr]|npm)_[A-Za-z0-9]{36,251})",
        checksum=ends_in_its_crc32,
    ),
    Detector(
        "wallet_key",
        (b"xprv", b"yprv", b"zprv"),
        rb"(?P<value>[xyz]prv[1-9A-HJ-NP-Za-km-z]{107})",
        checksum=is_base58check,
    ),
    Detector(
        "private_key",
        (b"-----BEGIN ",),
        rb"(?P<value>-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \2PRIVATE KEY-----)",
    ),
)
DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Positions are zero-based code point offsets with an exclusive end. Secrets are sorted by start, then by the order
    of ``detectors``. Each detector reports its leftmost non-overlapping matches, excluding those that are too short or
    fail checksum validation. Matches of different kinds may overlap. For an assignment, the span covers only the
    value, unless ``whole_matches`` is set, in which case it starts at the key name.

    Each row is scanned in full and independently, without a shuffle. Null text yields no secrets. Other columns pass
    through, and empty input gives an empty result.
    """
    secret_type = pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )

    @arrow_udf(_SECRETS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(detectors, whole_matches)
        for texts in batches:
            yield release_memory(
                pa.array(
                    [scanner.scan(text.as_py() or b"") for text in texts],
                    pa.list_(secret_type),
                )
            )

    return documents.withColumn(
        "secrets", scan(column(text_col).cast("string").cast("binary"))
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each value detected by ``find_secrets`` with ``mask``. Overlapping values are merged into one mask.

    All rows are returned. Key names in assignments, null texts, texts without secrets and other columns are unchanged.
    """
    text = column(text_col).cast("string")

    @arrow_udf("binary")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(detectors)
        mask_bytes = mask.encode()
        for texts in batches:
            yield release_memory(
                pa.array(
                    [
                        scanner.masked(value.as_py() or b"", mask_bytes)
                        for value in texts
                    ],
                    pa.binary(),
                )
            )

    return documents.withColumn(
        text_col, coalesce(redact(text.cast("binary")).cast("string"), text)
    )


class _SecretScanner:
    def __init__(self, detectors: Sequence[Detector], whole_matches: bool = False):
        self.detectors = detectors
        self.group = 0 if whole_matches else "value"
        self.patterns = [re.compile(detector.pattern) for detector in detectors]
        self.automaton = ahocorasick.Automaton()
        for detector_idx, detector in enumerate(detectors):
            for keyword in detector.keywords:
                normalized = keyword.translate(_HEX_NORMALIZATION_TABLE).decode(
                    "latin-1"
                )
                self.automaton.add_word(
                    normalized,
                    [*self.automaton.get(normalized, []), (detector_idx, len(keyword))],
                )
        self.automaton.make_automaton()

    def scan(self, utf8: bytes) -> list[tuple[str, int, int]]:
        # Drop UTF-8 continuation bytes so that byte offsets equal code point offsets.
        text = utf8.translate(None, _CONTINUATION_BYTES)
        spans = []
        last_match_end = [0] * len(self.detectors)
        for hit_end, keywords in self.automaton.iter(
            text.translate(_HEX_NORMALIZATION_TABLE).decode("latin-1")
        ):
            for detector_idx, length in keywords:
                start = hit_end + 1 - length
                if start >= last_match_end[detector_idx] and (
                    match := self.patterns[detector_idx].match(text, start)
                ):
                    last_match_end[detector_idx] = match.end()
                    if self.detectors[detector_idx].accepts(match["value"]):
                        spans.append(
                            (
                                match.start(self.group),
                                detector_idx,
                                match.end(self.group),
                            )
                        )
        return [
            (self.detectors[detector_idx].kind, start, end)
            for start, detector_idx, end in sorted(spans)
        ]

    def masked(self, utf8: bytes, mask: bytes) -> bytes | None:
        """Return the redacted text, or None if it has no secrets, so only changed texts are sent back to the JVM."""
        if not (secrets := self.scan(utf8)):
            return None
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80
        )
        segments, cursor = [], 0
        for _, start, end in secrets:
            if byte_offsets[start] >= cursor:
                segments.append(utf8[cursor : byte_offsets[start]])
            cursor = max(cursor, byte_offsets[end])
        return mask.join([*segments, utf8[cursor:]])
