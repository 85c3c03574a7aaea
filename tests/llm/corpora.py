"""Small synthetic corpora with edge cases, and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from closemark.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords\n",
    "no break and\x1fother\x85gaps\x00",
    "Ünï ÜNÏ 東京 🙂🙂 é it's WE'LL 12,345.6 <|endoftext|> ~ ^ ...",
]

# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = (
    "row id variant shared starts ends cut node size tokens block bucket pool key tie origin number position verdict "
    "score kept n_words n_removed shard slot piece length offset part turns label digest sign _salt _block a.b"
).split()


def frame(spark, rows, schema="doc_id long, text string"):
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def with_clashing_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS a_map")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words):
    rng = random.Random(seed)
    syllables = "ta ne ri os lu ke mi an do ver sol it".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


def apply_random_edits(text, seed, num_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choice([[], [f"edit{rng.randrange(4)}"]])
    return " ".join(words)


def get_shingles(text, n):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows, n=5, threshold_pct=75):
    shingle_sets = [get_shingles(text, n) for _, text in rows]
    degrees, roots = Counter(), {doc_id: doc_id for doc_id, _ in rows}
    for left, right in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            min_root, max_root = sorted(roots[rows[i][0]] for i in (left, right))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[i]), roots[doc_id], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def brute_force_remaining_words(rows, window=20):
    """Return the words remaining after substring deduplication, keyed by document ID."""
    seen, remaining = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining[doc_id] = [word for i, word in enumerate(words) if i not in removed]
    return remaining
