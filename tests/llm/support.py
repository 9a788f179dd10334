"""Synthetic corpora and naive reference implementations of the operators under test."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tabwright.runtime import create_local_df

TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é\u00a0x\u2003y 😀",
    "\x00 \x00\x00",
    "x" * 70_000,
    "again " * 3_000,
]


def create_texts_df(spark, rows, num_partitions=3):
    return create_local_df(spark, rows, TEXTS_SCHEMA).repartition(num_partitions)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_overlapping_texts(seed, n_texts, vocabulary=12, max_words=60):
    """Generate random (id, text) rows, many of them edited copies or fragments of earlier texts.

    IDs are shuffled and may be negative.
    """
    rng, texts = random.Random(seed), []
    vocab_words = [
        rng.choice(["w", "W", "é", "a-long-word-of-many-bytes-"]) + str(n)
        for n in range(vocabulary)
    ]
    for _ in range(n_texts):
        words = rng.choices(vocab_words, k=rng.randint(0, max_words))
        if texts and rng.random() < 0.6:
            copy = rng.choice(texts).split()
            start = rng.randint(0, len(copy))
            copy[start : start + rng.choice([0, 0, 1, 2, 30])] = words[
                : rng.choice([0, 0, 1, 2, 20])
            ]
            words = copy
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def reference_span_dedup(rows, window):
    """Return the words left in each document after removing every n-gram that duplicates an earlier one."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        words_by_id[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return words_by_id


def reference_contamination(texts, items, window):
    """Yield each text's word count, contaminated word positions and sorted IDs of the matching benchmark items."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram.setdefault(words[start : start + window], set()).add(item_id)
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for words in map(tokenize, texts):
        hit_positions, ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    ids |= matched_ids
        yield len(words), hit_positions, sorted(
            str(item_id) for item_id in ids - {None}
        )


def components(rows, n_words, threshold):
    """Compute connected components by all-pairs Jaccard similarity.

    Maps each document ID to its shingle count, the minimum ID in its component and its edge count.
    """
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[n : n + n_words])
            for n in range(max(len(words) - n_words + 1, bool(words)))
        }
    groups, n_edges = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left]) + len(shingles[right]) - overlap
        ) >= Fraction(str(threshold)):
            n_edges[left] += 1
            n_edges[right] += 1
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(groups[doc_id]), n_edges[doc_id])
        for doc_id in shingles
    }


def reference_periodic_runs(words, min_repeats=4, min_words=6):
    """Find periodic runs by trying every period.

    Returns the sorted (start, length, period) runs and the words left after collapsing each run to one period.
    """
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "1" if word == shifted else "0"
            for word, shifted in zip(words, words[period:])
        )
        for match in re.finditer(
            f"1{{{max((min_repeats - 1) * period, min_words - period)},}}", match_mask
        ):
            min_periods.setdefault((match.start(), len(match[0]) + period), period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [word for pos, word in enumerate(words) if pos not in dropped]


def group_turns_by_conversation(rows):
    """Group (conv_id, turn, role, text) rows into an ordered sequence of (role, text) pairs per conversation."""
    sequences = {}
    turns = [
        (conv, turn is not None, turn, role or "", text or "")
        for conv, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        turn for turn in turns if turn[0] is not None
    ):
        sequences[conv_id] = (*sequences.get(conv_id, ()), (role, text))
    return sequences


def reference_trie_nodes(sequences):
    """Traverse the trie and return one tuple per node: minimum conversation ID, depth, the parent's minimum ID,
    conversation, child and leaf counts, bytes saved, and the digest of the conversation IDs that end there.
    """
    nodes = []

    def visit(conv_ids, depth, parent):
        children = {}
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(sequences[conv_id]) == depth
        ]
        for conv_id in (conv_id for conv_id in conv_ids if conv_id not in terminal_ids):
            children.setdefault(sequences[conv_id][depth], []).append(conv_id)
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0]) for child_ids in children.values()
        ]
        size = len(sequences[conv_ids[0]][depth - 1][1].encode()) if depth else 0
        n_leaves = sum(stats[0] for stats in child_stats) or 1
        saved = sum(stats[1] for stats in child_stats) + (len(conv_ids) - 1) * size
        digest = sha256(",".join(map(str, terminal_ids)))
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                saved,
                digest,
            )
        )
        return n_leaves, saved

    visit(sorted(sequences), 0, None)
    return sorted(nodes)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_unigram_scores(texts, train_mask):
    """Yield each text's token count, in-vocabulary token count and log10 probability with add-half smoothing."""
    tokenized = [[*split_on_whitespace(ascii_lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized, train_mask)
        if is_train
        for token in tokens
    )
    normalizer = counts.total() + (len(counts) + 1) / 2
    for tokens in tokenized:
        yield len(tokens), sum(token in counts for token in tokens), sum(
            math.log10((counts[t] + 0.5) / normalizer) for t in tokens
        )


def reference_secret_spans(text, whole_matches=False):
    """Return the spans of the three generic secret kinds by scanning the full text with each regex."""
    rules = {
        "assign": (
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
