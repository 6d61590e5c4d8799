"""Unoptimized pure-Python reference implementations of the exact operators."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from xxhash import xxh64_intdigest

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], width: int) -> list[tuple]:
    """Return all sliding windows of ``width`` items. Shorter non-empty input yields one window."""
    count = max(len(items) - width + 1, min(len(items), 1))
    return [tuple(items[start : start + width]) for start in range(count)]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    return set(windows(words((text or "").translate(_ASCII_LOWERCASE_TABLE)), width))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_near_duplicate_clusters(
    docs: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Cluster documents by Jaccard similarity, comparing every pair that shares a shingle."""
    shingle_sets = [shingles(text, width) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for j, n_shared in Counter(
            j for shingle in shingle_set for j in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= threshold_pct * (
                len(shingle_set) + len(shingle_sets[j]) - n_shared
            )
            if is_similar and clusters[j] is not clusters[i]:
                clusters[j] |= clusters[i]
                for member in clusters[i]:
                    clusters[member] = clusters[j]
        for shingle in shingle_set:
            inverted_index[shingle].append(i)

    def get_cluster_id(cluster: set[int]) -> int | None:
        return min(
            (docs[i][0] for i in cluster if docs[i][0] is not None), default=None
        )

    return [
        (doc_id, len(shingle_set), get_cluster_id(cluster))
        for (doc_id, _), shingle_set, cluster in zip(docs, shingle_sets, clusters)
    ]


def compute_base_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def find_ngram_overlaps(
    docs: list[tuple], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched positions and matched benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for window in windows(tokenize(text), width):
            ids_by_ngram[window].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        tokens = tuple(tokenize(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[tokens[start : start + length]]
        rows.append(
            (doc_id, len(tokens), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return rows


def compute_source_targets(
    sizes: dict[str | None, int], weight_cycle=(5, 2, 1), max_repeats=3
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[rank % len(weight_cycle)]
        for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(scale * weight) for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_repeats * sizes[source]
            del weights[source]
    return targets


def conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """Group rows by conversation id into ordered lists of (role, text) turns."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def compute_conversation_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, turns in conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int, int]]:
    """Bin-pack chunks one at a time and return the (sequence, offset, length) of each."""
    bin_loads, placements = [], []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= window
        ]
        best_bin = max(
            candidate_bins, key=bin_loads.__getitem__, default=len(bin_loads)
        )
        bin_loads += [0] * (best_bin == len(bin_loads))
        placements.append((best_bin, bin_loads[best_bin], length))
        bin_loads[best_bin] += length
    return sorted(placements)


def quantize_and_pad_vectors(rows: list[tuple], multiple: int = 1) -> list[tuple]:
    """Drop (id, vector, label) rows with invalid vectors, then quantize and zero-pad the rest."""

    def is_valid(vector: list | None) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    valid_rows = [row for row in rows if is_valid(row[1])]
    dim = (
        math.ceil(max((len(row[1]) for row in valid_rows), default=0) / multiple)
        * multiple
    )
    return [
        (
            vec_id,
            [math.floor(256 * x) for x in vector] + [0] * (dim - len(vector)),
            label,
        )
        for vec_id, vector, label in valid_rows
    ]


def compute_pq_codes(
    rows: list[tuple], n_subspaces: int, n_centroids: int, n_iterations: int
) -> tuple:
    """Return the product quantization codebooks and the (id, code, error) of each valid row."""
    valid_rows = sorted(
        quantize_and_pad_vectors(rows, n_subspaces),
        key=lambda row: (row[0] is None, row[0], row[1]),
    )
    sub_dim = len(valid_rows[0][1]) // n_subspaces
    codebooks, assignments = [], []
    for start in range(0, sub_dim * n_subspaces, sub_dim):
        points = [vector[start : start + sub_dim] for _, vector, _ in valid_rows]
        centroids = points[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for point in points:
                clusters[_find_nearest_centroid(point, centroids)[1]].append(point)
            centroids = [
                [sum(axis) // len(axis) for axis in zip(*clusters[i])] or centroid
                for i, centroid in enumerate(centroids)
            ]
        codebooks.append(centroids)
        assignments.append(
            [_find_nearest_centroid(point, centroids) for point in points]
        )
    encoded_rows = [
        (row[0], bytes(code for _, code in nearest), sum(error for error, _ in nearest))
        for row, nearest in zip(valid_rows, zip(*assignments))
    ]
    return codebooks, encoded_rows


def _find_nearest_centroid(
    point: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = (
        sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
    )
    return min((distance, i) for i, distance in enumerate(distances))


def triples(
    rows: list[tuple], anchor_every: int, n_positives=5, n_negatives=10
) -> list[tuple]:
    valid_rows = [
        row
        for row in quantize_and_pad_vectors(rows)
        if row[0] is not None and row[2] is not None
    ]
    triplets = []
    for i, (anchor_id, anchor, label) in enumerate(valid_rows):
        if anchor_id % anchor_every:
            continue
        ranking = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, other_label == label)
            for vec_id, vector, other_label in valid_rows[:i] + valid_rows[i + 1 :]
        )
        positives = [
            (vec_id, -score) for score, vec_id, same_label in ranking if same_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in ranking if not same_label
        ]
        for positive_id, pos_score in positives[:n_positives]:
            hard_negatives = [
                neg
                for neg in negatives
                if 30 * pos_score <= 100 * neg[1] <= 90 * pos_score
            ]
            for rank, (vec_id, score) in enumerate(
                hard_negatives[:n_negatives], start=1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, pos_score, score)
                )
    return triplets


def _count_trigram_buckets(text: str) -> Counter:
    padded = re.sub(rb"[^a-z\x80-\xff]", b"\0", f" {text.lower()} ".encode())
    trigrams = (padded[i - 1 : i + 2] for i in range(1, len(padded) - 1) if padded[i])
    return Counter(
        int.from_bytes(trigram) * 2654435761 % 2**32 >> 15 for trigram in trigrams
    )


def compute_language_posteriors(
    train_rows: list[tuple], rows: list[tuple], suffix_languages: dict[str, str]
) -> list:
    """Return language posteriors for each (text, declared language, host, domain, suffix) row."""
    counts = defaultdict(Counter)
    for text, language in train_rows:
        counts[language] += _count_trigram_buckets(text)
    classes = [*counts, "und"]

    def normalize(weights: dict) -> dict:
        return {
            language: weight / sum(weights.values())
            for language, weight in weights.items()
        }

    def compute_likelihoods(text: str) -> dict:
        scores = {"und": 0.0} | {
            language: sum(
                n
                * math.log(
                    0.95 * bucket_counts[bucket] / bucket_counts.total() * 32**3 + 0.05
                )
                / 3
                for bucket, n in _count_trigram_buckets(text).items()
            )
            for language, bucket_counts in counts.items()
        }
        return normalize(
            {lang: math.exp(s - max(scores.values())) for lang, s in scores.items()}
        )

    scored_rows = [
        (compute_likelihoods(text), *rest, i) for i, (text, *rest) in enumerate(rows)
    ]
    global_prior = normalize(
        {lang: 1 + sum(row[0][lang] for row in scored_rows) for lang in classes}
    )
    posteriors = []
    for current in scored_rows:
        likelihoods, declared, _, _, suffix, _ = current
        prior = dict(global_prior)
        if suffix in suffix_languages:
            prior = {
                lang: 0.8 * (lang == suffix_languages[suffix]) + 0.2 * prior[lang]
                for lang in classes
            }
        for level, child in ((4, 3), (3, 2), (2, 5)):
            siblings = [
                r[0]
                for r in scored_rows
                if r[level] == current[level] and r[child] != current[child]
            ]
            prior = normalize(
                {
                    lang: sum(r[lang] for r in siblings) + 5 * prior[lang]
                    for lang in classes
                }
            )
        for lang in classes if declared else ():
            same_tag_mass = sum(
                row[0][lang] for row in scored_rows if row[1] == declared
            )
            any_tag_mass = sum(row[0][lang] for row in scored_rows if row[1])
            prior[lang] *= (
                same_tag_mass + 9 * (lang == declared) + 1 / len(classes)
            ) / (any_tag_mass + 10)
        posteriors.append(
            normalize({lang: likelihoods[lang] * prior[lang] for lang in classes})
        )
    return posteriors


def predict_forest_probability(forest, features: list[float]) -> float:
    tree_probs = []
    for node in forest.roots:
        while forest.left[node] != node:
            goes_left = features[forest.feature[node]] <= forest.threshold[node]
            node = forest.left[node] if goes_left else forest.right[node]
        tree_probs.append(forest.positive_share[node])
    return sum(tree_probs) / len(tree_probs)


def spark_xxhash64(type_codes: str, *values: int | str) -> int:
    """Compute Spark's xxhash64 of the values. Type codes: i for int, q for long, s for string."""
    state = 42
    for code, value in zip(type_codes, values, strict=True):
        state = xxh64_intdigest(
            value.encode() if code == "s" else struct.pack(code, value), state
        )
    return state - (state >> 63 << 64)


def generate_digit_surrogates(
    numbers: set[str], kind: str, key: str, same_length_attempts: int
) -> dict:
    surrogates, attempt = {}, 0
    while len(surrogates) < len(numbers):
        for number in sorted(numbers - set(surrogates)):
            seed = sha256(key + sha256("\0".join([key, kind, number, str(attempt)])))
            length = len(number) + max(attempt + 1 - same_length_attempts, 0)
            candidate = "".join(
                str(spark_xxhash64("si", seed, i) % 10) for i in range(length)
            )
            if candidate not in numbers and candidate not in surrogates.values():
                surrogates[number] = candidate
        attempt += 1
    return surrogates


def assign_mixture_slots(
    sources: dict[str, tuple[int, int]], blocks_per_shard: int
) -> list[tuple]:
    """Return (shard, slot, source, epoch, block) rows from per-source (full blocks, slot quota)."""

    def permute_index(index: int, count: int, key: int) -> int:
        for step in range(64):
            partner = (spark_xxhash64("qi", key, step) - index) % count
            index = (
                partner
                if spark_xxhash64("qiq", key, step, max(index, partner)) < 0
                else index
            )
        return index

    sorted_sources = sorted(sources, key=lambda source: spark_xxhash64("s", source))
    population = [
        source for source in sorted_sources for _ in range(sources[source][1])
    ]
    samples = [
        population[spark_xxhash64("iq", 0, slot) % len(population)]
        for slot in range(len(population))
    ]
    slots = []
    for shard, start in enumerate(range(0, len(samples), blocks_per_shard)):
        blocks = []
        for source, (size, quota) in sorted(sources.items()):
            counts = (
                samples[:end].count(source) for end in (start, start + blocks_per_shard)
            )
            for sample_index in range(
                *(count * quota // samples.count(source) for count in counts)
            ):
                epoch, index = divmod(sample_index, size)
                block = permute_index(
                    index, size, spark_xxhash64("isq", 0, source, epoch)
                )
                blocks.append((source, epoch, block))
        key = spark_xxhash64("iq", 0, shard)
        slots += [
            (shard, permute_index(n, len(blocks), key), *block)
            for n, block in enumerate(blocks)
        ]
    return sorted(slots)


def fit_decision_list(rows: list[tuple[dict, bool, bool]]) -> list[list[tuple]]:
    """Grow and prune rules from (integer features, is bad, is in the grow set) rows."""

    def filter_covered(rule: list[tuple], subset: list[tuple]) -> list[tuple]:
        return [
            row
            for row in subset
            if all(
                (row[0][name] > threshold) == above for name, above, threshold in rule
            )
        ]

    def count_bad(subset: list[tuple]) -> int:
        return sum(row[1] for row in subset)

    def foil_gain(condition: tuple, subset: list[tuple]) -> float:
        covered = filter_covered([condition], subset)
        return (n_bad := count_bad(covered)) and n_bad * math.log2(
            n_bad * len(subset) / (len(covered) * count_bad(subset))
        )

    conditions = {
        (name, above, row[0][name] + 0.5)
        for row in rows
        for name in row[0]
        for above in (False, True)
    }
    rules = []
    while True:
        rule, grow_set = [], [row for row in rows if row[2]]
        while (
            foil_gain(
                best := max(sorted(conditions), key=lambda c: foil_gain(c, grow_set)),
                grow_set,
            )
            > 0
        ):
            rule, grow_set = [*rule, best], filter_covered([best], grow_set)
        prune_set = [row for row in rows if not row[2]]
        prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
        rule = max(
            prefixes,
            key=lambda p: sum(2 * r[1] - 1 for r in filter_covered(p, prune_set)),
            default=[],
        )
        covered = filter_covered(rule, rows)
        if not rule or count_bad(covered) < max(3, 0.8 * len(covered)):
            return rules
        rules.append(rule)
        rows = [row for row in rows if not filter_covered(rule, [row])]


def compute_nbsvm_margins(
    train_rows: list[tuple[str, int]], texts: list[str]
) -> np.ndarray:
    """Fit an NBSVM on unhashed n-grams by projected gradient ascent and return the texts' margins."""

    def featurize(text: str) -> dict[tuple, float]:
        tokens = words(text.lower())
        shapes = [
            re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)) for word in words(text)
        ]
        shapes = [
            "again" if tokens[n - 1 : n] == [tokens[n]] else shapes[n]
            for n in range(len(tokens))
        ]
        feature_groups = [
            {
                (group, width, ngram)
                for width in widths
                for ngram in windows(items, width)
            }
            for group, items, widths in ((0, tokens, (1, 2)), (1, shapes, (1, 2, 3, 4)))
        ]
        return {gram: len(grams) ** -0.5 for grams in feature_groups for gram in grams}

    vocabulary = sorted({gram for text, _ in train_rows for gram in featurize(text)})
    x_train, x_test = (
        np.array(
            [
                [features.get(gram, 0) for gram in vocabulary]
                for features in map(featurize, split)
            ]
        )
        for split in ([text for text, _ in train_rows], texts)
    )
    signs = np.array([2 * label - 1 for _, label in train_rows])
    pos_counts, neg_counts = (
        (x_train[signs == sign] > 0).sum(axis=0) for sign in (1, -1)
    )
    log_ratios = np.log(
        (pos_counts + 1)
        / (pos_counts.sum() + 2**20)
        * (neg_counts.sum() + 2**20)
        / (neg_counts + 1)
    )
    x_signed = (
        np.column_stack([x_train * log_ratios, np.ones(len(x_train))]) * signs[:, None]
    )
    gram_matrix = x_signed @ x_signed.T
    duals = np.zeros(len(x_train))
    step_size = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - gram_matrix @ duals), 0, 1)
    return np.column_stack([x_test * log_ratios, np.ones(len(x_test))]) @ (
        duals @ x_signed
    )
