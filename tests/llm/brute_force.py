"""Brute-force reference implementations of connected components and spelling variants."""


def find_connected_components(ids, edges):
    """Map each id to the minimum id in its connected component, given undirected (src, dst) ``edges``."""
    components = {node: node for node in ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if components[src] != components[dst]
    ]:
        for src, dst in pending_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def brute_force_spelling_variants(counts, min_ratio=5):
    """Return sorted (word, form, root, n, n_near, form_n) rows by trying all single edits of each word in ``counts``."""
    letters = ["", *set("".join(counts))]
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        edits = (
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in letters
            for skip in (0, 1)
        )
        neighbors[word] = {edit for edit in edits if edit != word and edit in counts}
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = (
            most_frequent if counts.get(most_frequent, 0) >= min_ratio * n else None
        )

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in sorted(counts.items())
    ]
