"""Generate fill-in-the-middle (FIM) examples that train a model to predict a missing span.

A text is a sequence of *units*, such as lines. ``regexp_count`` counts them, and a hash of the
document ID selects two split points a <= b. Each row gets its own regex, whose groups ``unit{a}``
and ``unit{b-a}`` capture the prefix and middle, leaving the remainder as the suffix. A single
replacement then produces the output. The quantifiers are possessive, so matching neither backtracks
nor recurses, regardless of the number of units. Only built-in expressions are used, with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import asdict, astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Java regexes for units. Matches must be non-empty and together cover the entire text.
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
WORD_PATTERN = r"\s*+\S++|\s++"
CHARACTER_PATTERN = r"(?s:.)"

_SEGMENT_ORDERS = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}
_SPLIT_PATTERN_TEMPLATE = (
    r"\A(?<prefix>(?:%1$s){%2$d}+)(?<middle>(?:%1$s){%3$d}+)(?<suffix>(?s:.*+))"
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start each segment. They must not overlap, so outputs parse unambiguously."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = any(a in b for a, b in permutations(tokens, 2))
        overlaps = (
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        )
        if has_nested or any(overlaps):
            raise ValueError(
                f"Sentinels must not contain or overlap one another: {tokens}"
            )

    def occur_in(self, text: Column) -> Column:
        return (
            text.contains(self.prefix)
            | text.contains(self.suffix)
            | text.contains(self.middle)
        )

    def template(self, form: str) -> str:
        """Return the regex replacement string that arranges the captured segments for ``form``."""
        escaped = {
            segment: re.sub(r"[\\$]", r"\\\g<0>", token)
            for segment, token in asdict(self).items()
        }
        return "".join(
            f"{escaped[segment]}${{{segment}}}" for segment in _SEGMENT_ORDERS[form]
        )

    def part(self, output: Column, name: str) -> Column:
        """Extract the 'prefix', 'middle' or 'suffix' segment, from its sentinel to the next."""
        tokens = asdict(self)
        segment = substring_index(output, tokens.pop(name), -1)
        for other_token in tokens.values():
            segment = substring_index(segment, other_token, 1)
        return segment

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an output in the given ``form``."""
        segments = (self.part(output, name) for name in ("prefix", "middle", "suffix"))
        return when(form == PLAIN, output).otherwise(concat(*segments))


@dataclass(frozen=True)
class InfillingTransform:
    """Apply FIM to ``percent`` of texts, using suffix-first order for ``spm_percent`` of those.

    Sampling uses the SHA-256 of ``seed`` and the document ID, so reruns and duplicate rows give
    identical results. Null IDs and texts are treated as empty strings, and invalid UTF-8 is replaced
    with U+FFFD. Equal split points produce an empty middle. Texts that are empty or contain a
    sentinel stay plain. Long texts are not truncated, and empty input produces empty output.
    """

    unit: str = LINE_PATTERN
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100.")

    def examples(self, docs: DataFrame) -> DataFrame:
        """Return one example per row, with ``doc_id``, unit count ``n``, ``form`` and ``output``.

        ``prefix_chars`` and ``middle_chars`` are lengths in code points, and are null for plain
        texts. Other input columns are ignored.
        """
        df = self._with_outputs(docs.select("doc_id", "text"))
        fim_output = when(col("form") != PLAIN, col("output"))
        lengths = (
            length(self.sentinels.part(fim_output, name))
            .cast("long")
            .alias(f"{name}_chars")
            for name in ("prefix", "middle")
        )
        return df.select("doc_id", "n", "form", *lengths, "output")

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the transformed output, preserving all other columns."""
        df = self._with_outputs(docs.select("doc_id", "text", struct("*").alias("row")))
        rewritten = col("row").withField("text", col("output"))
        return df.select(rewritten.alias("row")).select("row.*")

    def _with_outputs(self, df: DataFrame) -> DataFrame:
        hash_key = concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string"))
        text, form = col("text"), col("form")
        valid_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
        df = df.withColumns({"text": valid_text, "digest": sha2(hash_key, 256)})

        hashes = [
            conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)
        ]
        is_plain = (
            (text == "")
            | (hashes[2] % 100 >= self.percent)
            | self.sentinels.occur_in(text)
        )
        selected_form = (
            when(is_plain, PLAIN)
            .when(hashes[3] % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )
        n_units = regexp_count(text, lit(self.unit)).cast("long")
        df = df.withColumns({"n": n_units, "form": selected_form})

        a, b = (hash_value % (col("n") + 1) for hash_value in hashes[:2])
        pattern = format_string(
            _SPLIT_PATTERN_TEMPLATE, lit(self.unit), least(a, b), F.abs(a - b)
        )
        spm_template, psm_template = map(self.sentinels.template, (SPM, PSM))
        fim_output = regexp_replace(
            text, pattern, when(form == SPM, spm_template).otherwise(psm_template)
        )
        return df.withColumn("output", when(form == PLAIN, text).otherwise(fim_output))
