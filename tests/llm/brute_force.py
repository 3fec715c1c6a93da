"""Brute-force reference implementations that compute expected results for the corpus operators."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import combinations, groupby, pairwise
from math import log
from os.path import commonprefix

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def groups(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Return each node's connected component ID (the smallest reachable ID) and degree."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in ids}


def find_jaccard_components(
    texts: dict[int, str | None], threshold_pct: int = 75, size: int = 5
) -> dict[int, tuple[int, int, int]]:
    """Return each document's distinct shingle count, component ID and degree."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, postings.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), count))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), *stats)
        for doc_id, stats in groups(list(shingle_sets), edges).items()
    }


def find_cosine_pairs(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple[int, int]]:
    """Return row index pairs with the same label and a cosine similarity of at least `threshold`."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels), 1
    )
    return [tuple(pair) for pair in np.argwhere(adjacency).tolist()]


def remove_repeated_substrings(
    texts: list[str | None], length: int = 400
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return results


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams; flag low quality."""
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def _passes_luhn_check(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                digits[::-2] + "".join(str(2 * int(digit)) for digit in digits[-2::-2]),
            )
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(_extract_digits(match)) <= 19
        and _passes_luhn_check(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def summarize_spans(text: str | None, detectors: dict, by_start: bool) -> tuple:
    """Return the number of valid matches per detector and the SHA-256 digest of the span list."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    if by_start:
        spans.sort(key=lambda span: span[1])
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in detectors),
        sha256(serialized.encode()).hexdigest(),
    )


def extract_letter_tokens(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def _one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_len = (
        len(commonprefix([shorter, longer]))
        if len(longer) == len(shorter) + 1
        else None
    )
    return prefix_len is not None and shorter[prefix_len:] == longer[prefix_len + 1 :]


def find_spelling_variants(
    counts: dict[str, int], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Compare all word pairs and return (word, correction, root, count, neighbour count, correction's count)."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours, corrections = defaultdict(list), {}
    for left, right in combinations(counts, 2):
        if _one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    for word, candidates in neighbours.items():
        if (
            counts[
                best := min(
                    candidates, key=lambda candidate: (-counts[candidate], candidate)
                )
            ]
            >= 2 * counts[word]
        ):
            corrections[word] = best

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def plain_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_ngram_index(items: list[tuple], size: int) -> dict[tuple[str, ...], set]:
    """Map each n-gram to the IDs of the items that contain it."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_terms(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    return ngram_index


def measure_contamination(
    text: str | None, ngram_index: dict[tuple[str, ...], set]
) -> tuple[int, int, list]:
    """Return the word count, the number of words covered by indexed n-grams, and the matching item IDs."""
    words = plain_terms(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def find_minimal_phrase_spans(
    words: list[str], phrase: tuple[str, ...], slop: int
) -> list[tuple[int, int]]:
    """Return the minimal spans that contain the phrase's terms in order, with up to `slop` intervening words."""

    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return end <= len(words) and all(term in remaining for term in phrase)

    spans = [
        (start, start + len(phrase) + extra)
        for start in range(len(words))
        for extra in range(slop + 1)
    ]
    return [
        (a, b)
        for a, b in spans
        if contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


def repair_conversation(
    rows: list[tuple], rerole_cost=1, delete_cost=2, insert_cost=5, truncated_cost=5
) -> tuple[tuple, list[tuple]]:
    """Repair (turn, role, text) rows by uniform-cost search and return the report and repaired (role, text) turns."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, *row[row[0] is None :]))
    messages = [(role, text) for _, role, text in rows]
    defects = []
    for position, (role, text) in enumerate(messages):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in messages[:position]
        defects.append(
            "b"
            if not non_space_chars
            else (
                "d" if is_duplicate else "t" if non_space_chars[-1] not in ".!?" else ""
            )
        )

    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, n_consumed, repaired = heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (n_consumed, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((n_consumed, role_codes[-1:]))
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            break
        edits = [("I", insert_cost, 0, [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(rows):
            edits.append(("D", delete_cost, 1, []))
            if defects[n_consumed] in ("", "t"):
                penalty = truncated_cost * (defects[n_consumed] == "t")
                edits.append(("K", penalty, 1, [messages[n_consumed]]))
                edits += [
                    ("R", rerole_cost + penalty, 1, [(role, messages[n_consumed][1])])
                    for role in ("user", "assistant")
                ]
        for opcode, edit_cost, step, added in edits:
            heappush(
                heap,
                (
                    cost + edit_cost,
                    script + opcode,
                    n_consumed + step,
                    (*repaired, *added),
                ),
            )

    turns = {turn for turn, _, _ in rows if turn is not None}
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        f"{a[:1]} {b[:1]}" not in ("s u", "u a", "a u")
        for (a, _), (b, _) in pairwise(messages)
    )
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_missing_turns,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        script,
        digest,
    ), list(repaired)


def denoise_with_style_tree(pages: list[dict]) -> tuple[list[float], list[str]]:
    """Return a host's sorted node importances and denoised page texts. A node is text or a dict of named children."""
    importances = {}

    def score_node(path: tuple, nodes: list) -> float:
        style_counts = Counter(
            node if isinstance(node, str) else tuple(node) for node in nodes
        )
        score = -sum(
            n / len(nodes) * log(n / len(nodes), len(nodes))
            for n in style_counts.values()
        )
        if isinstance(nodes[0], dict):
            child_scores = [
                score_node(
                    (*path, name), [parent[name] for parent in nodes if name in parent]
                )
                for node in nodes
                for name in node
            ]
            score += 0.9 ** len(style_counts) * (np.mean(child_scores) - score)
        importances[path] = score
        return score

    def extract_content(path: tuple, node: dict | str) -> list[str]:
        if all(
            score < 0.4
            for node_path, score in importances.items()
            if node_path[: len(path)] == path
        ):
            return []
        return (
            [node]
            if isinstance(node, str)
            else [
                text
                for name in node
                for text in extract_content((*path, name), node[name])
            ]
        )

    score_node((), pages)
    return sorted(importances.values()), [
        " ".join(extract_content((), page)) for page in pages
    ]


def evaluate_line_removal(
    docs: list[tuple[str, object, str]],
) -> list[tuple[int, bool]]:
    """Return the removed word count and keep flag for each (host, article, text), given ground-truth article IDs."""

    def normalize_lines(text: str) -> list[tuple[str, ...]]:
        return [
            tuple(WORD_PATTERN.findall(re.sub("[0-9]+", "0", line.lower())))
            for line in text.split("\n")
        ]

    articles_by_line, results = defaultdict(set), []
    for host, article, text in docs:
        for line in normalize_lines(text):
            articles_by_line[host, line].add(article)
    for host, _, text in docs:
        n_words, *_, is_low_quality = text_statistics(text)
        n_removed = sum(
            len(line)
            for line in normalize_lines(text)
            if len(articles_by_line[host, line]) > 5
        )
        results.append(
            (
                n_removed,
                not is_low_quality and n_words - n_removed >= max(25, n_words / 2),
            )
        )
    return results
