"""What is counted in a text to judge it. All of it is built-in functions on a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.functions.basics import bind
from hourlake.llm.support.documents import (
    WORD_PATTERN,
    split_lines,
    null_to_empty,
    split_words,
)

_WINDOW_WORDS = 3


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over the whole text, all 0 for null.

    ``word_chars`` counts the code points in words, and ``n_dup_lines`` the lines with a word that
    equal an earlier line. ``n_repeat_words`` counts the words inside any three consecutive words
    that the text has more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def characters(kind: str) -> Column:
        return F.regexp_count(text, F.lit(kind))

    def counts(words: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": bind(
                lines, lambda every: F.size(every) - _distinct_count(every)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": characters(r"\p{Lu}"),
            "n_digits": characters("[0-9]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    return bind(split_words(text), counts)


def quality_features(counts: Column) -> dict[str, Column]:
    """The numbers that rules may test, from the ``text_statistics``. None is ever null."""

    def ratio(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_lines_per_word": ratio("n_dup_lines", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "n_words": counts["n_words"].cast("double"),
    }


def _distinct_count(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, so even the longest text costs only n log n."""

    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + at] for at in range(_WINDOW_WORDS)), start
        )

    def repeated_starts(entries: Column) -> Column:
        def beside_an_equal(windows: Column) -> Column:
            return F.filter(
                entries,
                lambda _, at: (windows[at] == F.get(windows, at - 1))
                | (windows[at] == F.get(windows, at + 1)),
            )

        windows = F.transform(
            entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
        )
        repeated = bind(windows, beside_an_equal)
        return F.transform(
            repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )

    every_start = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    starts = bind(F.sort_array(F.transform(every_start, window_at)), repeated_starts)
    covered = F.flatten(
        F.transform(starts, lambda at: F.sequence(at, at + _WINDOW_WORDS - 1))
    )
    return F.when(F.size(words) > _WINDOW_WORDS, _distinct_count(covered)).otherwise(0)
