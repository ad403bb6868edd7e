"""Allow or block URLs using glob rules, evaluated simultaneously by a bit-parallel Shift-And automaton.

Each character of each rule maps to one bit of a state vector spanning as many 64-bit words as needed. Consuming a
character shifts the state by one and masks it; ``*`` adds a self-loop on the preceding bit. Each URL is matched in a
single pass regardless of the rules, and no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

from billsieve.llm.frames import pack_columns, unpack_columns

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PORT = re.compile(r":[0-9]*+\Z")
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded form (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE = re.compile(
    r"%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)", re.IGNORECASE
)
# Separates host and path, neither of which can contain it. Wildcards never match it.
_HOST_PATH_SEPARATOR = "#"
_STATE_WORDS_PER_BATCH = 1 << 18
_MAX_MASK_BYTES = 64 << 20


@dataclass(frozen=True)
class Rule:
    """A rule to ``allow`` or ``block`` URLs on a host and its subdomains whose path starts with ``path``.

    In both components, ``*`` matches any characters within that component and ``?`` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or _HOST_PATH_SEPARATOR in self.name:
            raise ValueError(
                f"{self} needs the verdict allow or block, and no {_HOST_PATH_SEPARATOR}."
            )

    @property
    def name(self) -> str:
        """The concatenated host and path, used to identify the rule in the output."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern that the entire URL, formatted as ``.host#path``, must match."""
        return f"*.{self.host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))}{_HOST_PATH_SEPARATOR}{self.path}*"


# Gambling, adult, pill-selling, spam and advertising hosts, and pages that contain forms rather than prose.
BLOCKLIST_RULES = (
    *(
        Rule("block", f"{host}.*")
        for host in ("*casino*", "*poker*", "*-bets", "*-betting")
    ),
    *(Rule("block", f"{host}.*") for host in ("*porn*", "xxx*", "adult-*")),
    *(Rule("block", f"{host}.*") for host in ("*-pills", "*viagra*", "spam-*")),
    *(Rule("block", f"{host}.*") for host in ("ads", "ads-*", "adserver*")),
    *(
        Rule("block", "*", path)
        for path in ("/wp-admin/", "/wp-login.php", "*/checkout/", "*/cart/")
    ),
)


class GlobAutomaton:
    """Multi-pattern matcher that finds the first glob that fully matches each text."""

    def __init__(self, globs: Sequence[str]):
        bits_by_symbol: dict[str, list[int]] = {
            _HOST_PATH_SEPARATOR: [],
            "?": [],
            "*": [],
        }
        start_bits, end_bits, bit = [], [], -1
        for glob in globs:
            # Start bits have no incoming transition, so no state carries over from the previous glob.
            bit += 1
            start_bits.append(bit)
            for symbol in glob:
                bit += symbol != "*"
                bits_by_symbol.setdefault(symbol, []).append(bit)
            end_bits.append(bit)
        any_char_bits = bits_by_symbol.pop("?")
        self_loop_bits = bits_by_symbol.pop("*")
        self._words = max(bit, 0) // 64 + 1
        if 2 * (len(bits_by_symbol) + 1) * self._words * 8 > _MAX_MASK_BYTES:
            raise ValueError(
                "The rules are too many to send to every task; join plain host lists instead."
            )

        # One mask row per literal character in the globs, plus a final row for all other characters.
        alphabet = sorted(bits_by_symbol)
        self._alphabet = np.array([*map(ord, alphabet), 2**32 - 1], np.uint32)
        advance_bits = [
            bits_by_symbol[symbol] + any_char_bits * (symbol != _HOST_PATH_SEPARATOR)
            for symbol in alphabet
        ]
        self._advance = np.stack(
            [self._mask(bits) for bits in [*advance_bits, any_char_bits]]
        )
        self._stay = np.tile(self._mask(self_loop_bits), (len(alphabet) + 1, 1))
        self._stay[alphabet.index(_HOST_PATH_SEPARATOR)] = 0
        self._start, self._accept, self._ends = (
            self._mask(start_bits),
            self._mask(end_bits),
            np.array(end_bits, np.int64),
        )

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // self._words, 1)
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._accept
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            matches[start : start + batch_size] = np.where(
                bits != 0, np.searchsorted(self._ends, lowest_set_bit), -1
            )
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Return the final state for each text. Texts are processed in lockstep, sorted by descending length."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._alphabet, code_points)
        symbols[self._alphabet[symbols] != code_points] = len(self._alphabet) - 1
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths)
        offsets = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self._start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._advance[symbol] | state & self._stay[symbol]
            )
        return states[np.argsort(order)]


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def canonicalize_url(host: str, path: str) -> tuple[str, str]:
    """Return the canonical host and path, so that equivalent URLs compare equal.

    Strips user info, port and trailing dots from the host. In the path, decodes unreserved characters, collapses
    repeated slashes and resolves ``.`` and ``..`` segments. An empty path becomes ``/``.
    """
    segments = _UNRESERVED_ESCAPE.sub(lambda match: unquote(match[0]), path).split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(f"/{segment}")
    is_directory = segments[-1] in ("", ".", "..")
    return (
        _PORT.sub("", host.rpartition("@")[2]).rstrip("."),
        "".join(resolved) + "/" * is_directory,
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallback_rules: Sequence[Rule] = BLOCKLIST_RULES,
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``fallback`` and ``verdict`` columns for each ``url``.

    The longest of the ``rules`` matching the raw URL sets the verdict and is reported in ``rule``. Ties prefer
    ``block``, then alphabetical order. If none matches, the URL is normalized with :func:`canonicalize_url` and
    matched against ``rules``, then ``fallback_rules``. That match is reported in ``fallback``; if there is still
    none, ``default`` applies.

    A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are never truncated.
    Rows are evaluated independently, so duplicates are preserved and empty input yields empty output.
    """
    primary, secondary = (
        sorted(
            tier, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
        )
        for tier in (rules, fallback_rules)
    )
    automaton = GlobAutomaton([rule.glob for rule in primary + secondary])
    outcomes = pa.array(
        [
            *((rule.name, None, rule.verdict) for rule in primary),
            (None, None, default),
            *((None, rule.name, rule.verdict) for rule in primary + secondary),
        ],
        pa.struct(dict.fromkeys(("rule", "fallback", "verdict"), pa.string())),
    )

    def match_urls(urls: list[tuple[str, str]]) -> np.ndarray:
        return automaton.first_matches(
            [f".{host}{_HOST_PATH_SEPARATOR}{path}" for host, path in urls]
        )

    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = list(zip(hosts.to_pylist(), paths.to_pylist()))
        outcome_indices = match_urls(urls)
        unmatched = np.flatnonzero(
            (outcome_indices < 0) | (outcome_indices >= len(primary))
        )
        outcome_indices[unmatched] = (
            len(primary)
            + 1
            + match_urls([canonicalize_url(*urls[i]) for i in unmatched])
        )
        return outcomes.take(outcome_indices)

    packed = pack_columns(
        pages, host=extract_host(col("url")), path=extract_path(col("url"))
    )
    outcome = arrow_udf(
        evaluate_rules, "struct<rule: string, fallback: string, verdict: string>"
    )("host", "path")
    outcome_cols = {name: col("outcome")[name] for name in outcomes.type.names}
    return unpack_columns(
        packed.withColumn("outcome", outcome),
        host=col("host"),
        path=col("path"),
        **outcome_cols,
    )
