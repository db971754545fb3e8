"""Reference implementations of periodic runs and prefix tries, computed directly from their definitions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np


def sha256(text: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find all periodic runs as (start, length, period) by trying every period."""
    matches = []
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.r_[
            -1, np.flatnonzero(codes[period:] != codes[:-period]), len(words) - period
        ]
        for i in np.flatnonzero(
            np.diff(breaks) - 1 + period >= max(min_words, min_repeats * period)
        ):
            span = words[breaks[i] + 1 : breaks[i + 1] + period]
            if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                matches.append((int(breaks[i]) + 1, len(span), period))
    return sorted(matches, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], periodic_runs: list[tuple[int, int, int]]) -> str:
    """Return the text with every word after the first period of any run removed."""
    drop_indices = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in drop_indices
    ).decode()


def expected_run_summary(doc_id: int | None, words: list[bytes]) -> tuple:
    """Return the expected ``run_summaries`` row for a document."""
    periodic_runs = runs(words)
    start, length, period = min(
        periodic_runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
    )
    digests = sha256(
        "".join("{},{},{}\n".format(*run) for run in periodic_runs)
    ), sha256(collapsed(words, periodic_runs))
    return (
        doc_id,
        len(periodic_runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def expected_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected ``shared_prefixes`` rows for conversations of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(
                [tuple(turns[: depth + 1])][: len(turns) - depth]
            )
    leaf_counts, savings, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        savings[node] = sum(savings[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(node[-1][1].encode() if node else "")
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                savings[node],
                terminal_digest,
            )
        )
    return rows
