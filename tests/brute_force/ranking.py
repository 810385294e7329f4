"""Brute-force reference implementations of scoring, clustering, PageRank and the evaluation metrics."""

import math
import re
import string
from fractions import Fraction
from functools import cache

import numpy as np

from keyloom.functions.stemming import stem


def score(n, freq, contrib, word_freqs):
    return round(
        (math.log(n) + 1) * math.log(freq)
        - sum(map(math.log, word_freqs)) / n
        + math.log(contrib / freq),
        9,
    )


def validate_and_score(totals):
    """Return the ``(ngram_len, ngram, freq, score)`` rows and the validation errors for one corpus."""
    scores, errors = [], []
    for (n, ngram), (freq, contrib) in totals.items():
        if contrib is None:
            continue
        if freq is None:
            errors.append((n, ngram, 0, None, "no_frequency", None, None))
            continue
        word_counts = [
            (word, totals.get((1, word), (None,))[0]) for word in ngram.split()
        ]
        ngram_errors = [
            (
                n,
                ngram,
                position,
                word,
                "word_rarer" if count else "word_missing",
                freq,
                count,
            )
            for position, (word, count) in enumerate(word_counts, 1)
            if (count or 0) < freq
        ]
        errors += ngram_errors
        if not ngram_errors:
            scores.append(
                (
                    n,
                    ngram,
                    freq,
                    score(n, freq, contrib, [count for _, count in word_counts]),
                )
            )
    return scores, errors


def best(scores, top_k=100):
    ranked = sorted(scores, key=lambda row: (-row[3], row[1], row[0]))
    return [(ngram, value) for _, ngram, _, value in ranked[:top_k]]


def distance_matrix(vectors, metric):
    if metric == "cosine":
        return np.array([1 - vectors @ vector for vector in vectors])
    norm_order = 2 if metric in ("euclidean", "l2") else 1
    return np.array(
        [np.linalg.norm(vectors - vector, norm_order, axis=1) for vector in vectors]
    )


def compute_clusters(vectors, metric="cosine", threshold=0.30):
    """Return average-linkage clusters as lists of member indices.

    Each step searches all pairs and recomputes the merged cluster's mean distances from its members.
    """
    distances = distance_matrix(vectors, metric)
    labels = np.arange(len(vectors))
    means = np.where(
        np.triu(np.ones(distances.shape, bool), 1), distances.round(9), np.inf
    )
    while means.min() < threshold:
        low, high = np.unravel_index(means.argmin(), means.shape)
        labels[labels == high] = low
        sizes = np.bincount(labels, minlength=len(labels))
        sums = np.bincount(labels, distances[labels == low].mean(0), len(labels))
        new_means = np.where(sizes > 0, (sums / np.maximum(sizes, 1)).round(9), np.inf)
        means[low, low + 1 :], means[:low, low] = new_means[low + 1 :], new_means[:low]
        means[high, :] = means[:, high] = np.inf
    return [np.flatnonzero(labels == label).tolist() for label in np.unique(labels)]


def compute_merges(vectors, metric="cosine", threshold=np.inf):
    """Map each cluster merged into another to ``(parent, mean distance to parent, size)``.

    Each step recomputes the mean distances between all pairs of clusters.
    """
    distances = distance_matrix(vectors, metric)
    clusters = {i: [i] for i in range(len(vectors))}
    merges = {}
    while len(clusters) > 1:
        weights = np.array(
            [
                np.isin(range(len(vectors)), cluster) / len(cluster)
                for cluster in clusters.values()
            ]
        )
        means = np.where(
            np.tri(len(clusters), dtype=bool),
            np.inf,
            (weights @ distances @ weights.T).round(9),
        )
        if means.min() >= threshold:
            break
        low, high = (
            list(clusters)[i] for i in np.unravel_index(means.argmin(), means.shape)
        )
        merges[high] = low, float(means.min()), len(clusters[high])
        clusters[low] += clusters.pop(high)
    return merges


def build_random_walk(vectors, scores):
    restart = np.exp(scores) / np.exp(scores).sum()
    adjacency = np.maximum(vectors @ vectors.T, 0) * (1 - np.eye(len(vectors)))
    return (
        np.array([row / row.sum() if row.any() else restart for row in adjacency]),
        restart,
    )


def pagerank(vectors, scores):
    transitions, restart = build_random_walk(vectors, scores)
    ranks = np.full(len(vectors), 1 / len(vectors))
    for _ in range(100):
        previous = ranks
        ranks = 0.85 * ranks @ transitions + 0.15 * restart
        if abs(ranks - previous).sum() < len(vectors) * 1e-6:
            break
    return ranks.tolist()


def stationary_distribution(vectors, scores):
    transitions, restart = build_random_walk(vectors, scores)
    return np.linalg.solve(
        np.eye(len(vectors)) - 0.85 * transitions.T, 0.15 * restart
    ).tolist()


def members(phrases, word_list, metric="cosine", threshold=0.30):
    """Yield ``(phrase_rank, ngram, cluster_id, cluster_size, pagerank, is_representative)`` for each ranked phrase."""
    vectors = np.array([word_list.vector(ngram) for ngram, _ in phrases])
    for cluster in compute_clusters(vectors, metric, threshold) if phrases else []:
        pageranks = dict(
            zip(
                cluster,
                pagerank(vectors[cluster], [phrases[index][1] for index in cluster]),
            )
        )
        representative = min(
            cluster, key=lambda index: (-round(pageranks[index], 9), index)
        )
        for index in cluster:
            yield index + 1, phrases[index][0], cluster[0] + 1, len(cluster), pageranks[
                index
            ], index == representative


def sort_by_score(phrases):
    return sorted(phrases, key=lambda phrase: (-phrase[1], phrase[0]))


def uncontained(phrases):
    ranked = sort_by_score(phrases)
    return [
        row
        for index, row in enumerate(ranked)
        if all(row[0] not in other for other, _ in ranked[:index])
    ]


def keyphrases(scores, word_list, top_k=100, metric="cosine", threshold=0.30):
    phrases = best(scores, top_k)
    return uncontained(
        [
            phrases[row[0] - 1]
            for row in members(phrases, word_list, metric, threshold)
            if row[-1]
        ]
    )


def split_entries(phrases, references):
    def split_first_match(entries, gold):
        already_split = False
        for entry in entries:
            head, match, tail = entry.partition(gold)
            if already_split or not match:
                yield entry
                continue
            already_split = True
            pieces = ((head.strip(), False), (gold, True), (tail.strip(), False))
            yield from (
                piece
                for piece, is_hit in pieces
                if is_hit or piece not in string.punctuation
            )

    entries = [phrase.lower() for phrase, _ in phrases]
    for gold in references:
        entries = list(split_first_match(entries, gold))
    return entries


def hit_counts(phrases, references):
    entries = split_entries(phrases, references)
    hits = len(set(references) & set(entries))
    return hits, len(entries) - hits, len(set(references)) - hits


def share(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def micro_average(counts):
    tp, fp, fn = map(sum, zip(*counts))
    p, r = share(tp, tp + fp), share(tp, tp + fn)
    return tp, fp, fn, p, r, share(2 * p * r, p + r), share(5 * p * r, 4 * p + r)


@cache
def common_subsequence(left, right):
    if not left or not right:
        return 0
    if left[0] == right[0]:
        return 1 + common_subsequence(left[1:], right[1:])
    return max(common_subsequence(left[1:], right), common_subsequence(left, right[1:]))


def rouge(keyphrase, gold, stemmed):
    """Return the LCS length, followed by ROUGE-L precision, recall and F1 as exact fractions."""
    left, right = (
        tuple(
            stem(token) if stemmed and len(token) > 3 else token
            for token in re.findall("[a-z0-9]+", phrase.lower())
        )
        for phrase in (keyphrase, gold)
    )
    lcs = common_subsequence(left, right)
    p, r = (Fraction(lcs, len(tokens) or 1) for tokens in (left, right))
    return lcs, p, r, 2 * p * r / (p + r or 1)


def best_matches(phrases, references):
    for rank, (keyphrase, _) in enumerate(phrases[: len(references)], 1):
        candidates = [
            (rouge(keyphrase, gold, True), position, gold)
            for position, gold in enumerate(references, 1)
        ]
        metrics, position, gold = min(
            candidates, key=lambda candidate: (-candidate[0][3], candidate[1])
        )
        yield rank, keyphrase, position, gold, *map(float, metrics[1:])
