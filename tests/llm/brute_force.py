"""Brute-force, single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENSE_LABELS_BY_PHRASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_RULES = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_signals(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        position
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for position in range(i, i + 5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_license_mentions(text: str | None) -> tuple:
    """Return (n_words, n_base, first_word, last_word, base_labels)."""
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )
    phrases = [
        (phrase.split(), label) for phrase, label in _LICENSE_LABELS_BY_PHRASE.items()
    ]
    matches = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(tokens))
        if tokens[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def find_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_similarity_components(
    texts: Mapping[int, str | None], width: int, threshold: float
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) rows, linking documents by Jaccard similarity."""
    shingles = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_ASCII_LOWER))
        shingles[doc_id] = {
            " ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
        } - {""}
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = Counter()
    for (a, a_set), (b, b_set) in itertools.combinations(shingles.items(), 2):
        if (
            a_set
            and b_set
            and min(len(a_set), len(b_set))
            >= 0.99 * threshold * max(len(a_set), len(b_set))
        ):
            overlap = len(a_set & b_set)
            if overlap >= min_jaccard * (len(a_set) + len(b_set) - overlap):
                n_links.update([a, b])
                if components[a] is not components[b]:
                    merged = components[a] | components[b]
                    components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    ]


def top_k(
    queries: Mapping[int, Sequence[int]],
    candidates: Mapping[int, Sequence[int]],
    k: int,
) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) rows for each query's top ``k`` candidates by dot product."""
    rows = []
    for query_id, query in queries.items():
        others = [
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def source_targets(
    sizes: Mapping[str | None, int], weight_cycle: Sequence[int] = (5, 2, 1)
) -> dict[str | None, float]:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle(weight_cycle),
        )
    )
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def align_token_groups(
    texts: Sequence[str | None], a_file: str, b_file: str
) -> list[list[tuple[list[int], list[int]]]]:
    """For each text, split the ids from both tokenizers into groups at their shared token boundaries."""
    a = Tokenizer.from_file(a_file)
    b = SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    pieces = [b.id_to_piece(token_id).replace("▁", " ") for token_id in range(len(b))]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in pieces
    ]

    def align_text(text: str | None) -> list:
        if (
            not text
            or b"".join(b_bytes[token_id] for token_id in b.encode(text))
            != f" {text}".encode()
        ):
            return []
        # A byte-level vocabulary uses one character per byte.
        encoded = a.encode(f" {text}", add_special_tokens=False)
        b_ids = b.encode(text)
        a_by_end = dict(
            zip(itertools.accumulate(map(len, encoded.tokens)), encoded.ids)
        )
        b_by_end = dict(
            zip(
                itertools.accumulate(len(b_bytes[token_id]) for token_id in b_ids),
                b_ids,
            )
        )
        groups = [([], [])]
        for end in sorted(a_by_end | b_by_end):
            for token_ids, by_end in zip(groups[-1], (a_by_end, b_by_end)):
                token_ids += [by_end[end]] if end in by_end else []
            groups += [([], [])] if end in a_by_end and end in b_by_end else []
        return groups[:-1]

    return [align_text(text) for text in texts]


def count_linked_pairs(groups: Sequence[tuple[list[int], list[int]]]) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, a_count), (b_id, b_count) in itertools.product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def compute_alignment_scores(
    corpus: Sequence[Sequence[tuple[list[int], list[int]]]],
) -> list[tuple]:
    """Return (n_a, n_b, n_groups, n_links, n_best, count_sum) for each document's token groups."""
    links = [count_linked_pairs(groups) for groups in corpus]
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = {
        a_id: count for (a_id, _), count in reversed(doc_freq.most_common())
    }
    return [
        (
            sum(len(a_ids) for a_ids, _ in groups),
            sum(len(b_ids) for _, b_ids in groups),
            len(groups),
            doc_links.total(),
            sum(
                count
                for pair, count in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in doc_links.items()),
        )
        for groups, doc_links in zip(corpus, links)
    ]


def repair_conversation(
    rows: Sequence[tuple[int | None, str, str]],
) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the report metrics and the repaired (role, text) pairs for ordered (turn, role, text) rows.

    Searches left-to-right edit sequences by cost, breaking ties lexicographically, until the role order is valid.
    """
    faults, seen = [], set()
    for _, role, text in rows:
        checks = {"blank": not words(text), "duplicate": (role, text) in seen}
        checks["truncated"] = not "".join(words(text)).endswith((".", "!", "?"))
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))

    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")] + [
            (3, "D", [])
        ] * (position < len(rows))
        if position < len(rows) and faults[position] in (None, "truncated"):
            (_, original_role, text), penalty = (
                rows[position],
                faults[position] == "truncated",
            )
            edits += [
                (penalty, "K", [(original_role, text)]),
                *((2 + penalty, "R", [(r, text)]) for r in ("user", "assistant")),
            ]
        for edit_cost, edit, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + (edit != "I"),
                    (*repaired, *new_turns),
                ),
            )

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au")
        for a, b in itertools.pairwise(rows)
    )
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        edit_script,
    ), list(repaired)
