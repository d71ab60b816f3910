"""Document quality by weak supervision.

Simple rules vote good or bad, or abstain. Expectation-maximisation estimates from their agreement how accurate
each rule is, without any labels, and a document is judged by its posterior probability of being good. One
unreliable rule therefore no longer rejects it. Texts are read once and never shuffled; all work on rows is
done by built-in functions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import literal_array
from riskloom.llm.text import WORD_PATTERN, let, null_to_empty, words
from riskloom.operators.frames import collect_bounded
from riskloom.sources.scratch import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# How often a rule is believed to object beforehand: to a good document, to its own kind of defect and to another kind.
BAD_VOTE_PRIORS = 0.05, 0.95, 0.5
# That belief weighs as much as this share of the corpus plus this many documents.
PRIOR_SHARE, PRIOR_DOCUMENTS = 0.002, 5


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries of an array that share their key with another. The key must lead their sort order."""

    def repeated(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(ordered, i - 1))) | (
                key(entry) == key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(entries), repeated)


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting numbers that pack a window's hash and start finds the suspects cheaply. Only those are then sorted
    by their spelling, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)
    packed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*window(start)), 32) + start
    )
    suspects = _filter_duplicate_entries(packed, lambda entry: F.shiftright(entry, 32))
    spelled = F.transform(
        F.transform(suspects, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")),
        lambda start: F.struct(
            F.concat_ws(" ", *window(start)).alias("spelling"), start.alias("start")
        ),
    )
    repeats = _filter_duplicate_entries(spelled, lambda entry: entry["spelling"])[
        "start"
    ]
    covered = F.flatten(
        F.transform(repeats, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1))
    )
    return F.when(
        F.size(tokens) >= REPEAT_WINDOW, F.size(F.array_distinct(covered))
    ).otherwise(0)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules vote on, over each whole text. A null text has only zeros."""
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")

    def matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_capitals": matches(r"\p{Lu}"),
        "n_non_letters": matches(r"[^\p{L}\s\p{M}]"),
        "n_letterless_words": matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_little_words": matches(r"(?<!\S)\p{L}{1,3}+(?!\S)"),
        "n_sentences": matches(r"[.!?](?<![.!?]{2})(?!\S)"),
    }
    return docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        words("text").alias("words"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).select(
        "doc_id", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def vote(good: Column, bad: Column) -> Column:
    """A rule that abstains where neither condition holds or they are null."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Rules over :func:`text_signals` for prose in any language that puts spaces between words."""
    symbols = F.try_divide("n_symbols", "n_words")
    non_letters = F.try_divide("n_non_letters", "word_chars")
    letterless = F.try_divide("n_letterless_words", "n_words")
    # Articles, prepositions and conjunctions are short, which spares a list of them for every language.
    little_words = F.try_divide("n_little_words", "n_words")
    capitals = F.try_divide("n_capitals", "word_chars")
    word_length = F.try_divide("word_chars", "n_words")
    sentences = F.try_divide("n_sentences", "n_words")
    repeated_words = F.try_divide("n_repeat_words", "n_words")
    repeated_lines = F.try_divide("n_dup_lines", "n_lines")
    # Herdan's ratio of logarithms hardly changes with the length of a text, unlike the plain share of distinct words.
    variety = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return {
        "symbols": vote(good=symbols < 0.02, bad=symbols > 0.1),
        "letters": vote(good=non_letters < 0.1, bad=non_letters > 0.15),
        "real_words": vote(good=letterless < 0.1, bad=letterless > 0.2),
        "little_words": vote(good=little_words > 0.12, bad=little_words < 0.05),
        "capitals": vote(good=capitals < 0.1, bad=capitals > 0.3),
        "word_length": vote(
            good=word_length.between(4, 8), bad=~word_length.between(3, 10)
        ),
        "sentences": vote(
            good=sentences.between(0.025, 0.25), bad=~sentences.between(0.01, 0.5)
        ),
        "repeated_words": vote(good=repeated_words < 0.15, bad=repeated_words > 0.4),
        "repeated_lines": vote(good=repeated_lines < 0.1, bad=repeated_lines > 0.3),
        "variety": vote(good=variety > 0.9, bad=variety < 0.8),
    }


@dataclass(frozen=True)
class LabelModel:
    """Latent classes of documents, of which the first is good and the others are kinds of defect.

    ``likelihoods`` has, by class and rule, the chances of a bad vote, an abstention and a good vote. ``accuracies``
    has each rule's estimated share of right votes.
    """

    class_shares: list[float]
    likelihoods: list[list[list[float]]]
    accuracies: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """The probability that a document is good, given the array of its rules' votes."""

        def joint(share: Column, by_rule: Column) -> Column:
            chances = F.zip_with(
                by_rule, votes, lambda by_vote, cast: by_vote[cast - BAD]
            )
            return F.aggregate(chances, share, lambda product, chance: product * chance)

        by_class = F.zip_with(
            F.lit(self.class_shares),
            literal_array(self.likelihoods, "array<array<double>>"),
            joint,
        )
        return let(
            by_class,
            lambda joints: joints[0]
            / F.aggregate(joints, F.lit(0.0), lambda total, x: total + x),
        )


def fit_label_model(
    signals: DataFrame, rules: Mapping[str, Column], max_iterations: int = 500
) -> LabelModel:
    """Estimate by expectation-maximisation how every rule votes on good documents and on each kind of defect.

    Junk comes in unrelated kinds, and a single bad class would settle on the commonest and pass the others as
    good, so each rule seeds a class. Abstaining is no evidence, except for a rule that never votes good, whose silence
    is its approval. One aggregate counts all documents by their pattern of votes, and the iterations need only those
    counts, of which there are at most three to the number of rules.
    """
    patterns = signals.groupBy(F.array(*rules.values()).alias("votes")).count()
    counted = sorted(collect_bounded(patterns, "patterns of votes"))
    sizes = np.array([size for _, size in counted], float)
    votes = np.array([votes for votes, _ in counted], int).reshape(-1, len(rules))
    approves_silently = ~(votes == GOOD).any(axis=0)
    objected = votes == BAD
    approved = votes == np.where(approves_silently, ABSTAIN, GOOD)

    on_good, on_own_kind, on_other_kind = BAD_VOTE_PRIORS
    believed = np.vstack(
        [
            np.full(len(rules), on_good),
            np.where(np.eye(len(rules)), on_own_kind, on_other_kind),
        ]
    )
    believed_shares = np.array([0.5] + [0.5 / len(rules)] * len(rules))
    belief = PRIOR_SHARE * sizes.sum() + PRIOR_DOCUMENTS
    members = np.zeros((len(believed), len(sizes)))
    for _ in range(max_iterations):
        shares = (members.sum(axis=1) + belief * believed_shares) / (
            members.sum() + belief
        )
        objects = (members @ objected + belief * believed) / (
            members @ (objected | approved) + belief
        )
        joint = shares[:, None] * np.exp(
            np.log(objects) @ objected.T + np.log1p(-objects) @ approved.T
        )
        previous = members
        members = sizes * joint / joint.sum(axis=0)
        if np.abs(members - previous).sum() <= 1e-7 * sizes.sum():
            break

    right = members[0] @ approved + members[1:].sum(axis=0) @ objected
    accuracies = (right + 1) / (sizes @ (objected | approved) + 2)
    likelihoods = np.stack(
        [objects, np.where(approves_silently, 1 - objects, 1), 1 - objects], axis=2
    )
    return LabelModel(
        shares.tolist(), likelihoods.tolist(), dict(zip(rules, accuracies.tolist()))
    )


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """One row per input row: its :func:`text_signals`, ``quality``, ``objections``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of being good, and ``objections`` names the rules that voted bad. A
    text with too few words or mostly repeated ones has ``base_failed`` and is never kept; any other is kept if
    its quality reaches ``threshold``, ties included.

    Null and empty texts count zero everywhere and so fail the base. Long texts are measured whole. Null ids and
    repeated rows pass through and count in the estimation, other columns are ignored, and no rows give no rows.
    """
    rules = rules or default_rules()
    signals = materialize(compute_text_signals(docs))
    quality = let(F.array(*rules.values()), fit_label_model(signals, rules).posterior)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    objections = F.array_compact(
        F.array(*[F.when(rule == BAD, name) for name, rule in rules.items()])
    )
    judged = signals.withColumns(
        {"quality": quality, "objections": objections, "base_failed": base_failed}
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
