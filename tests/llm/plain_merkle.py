"""Pure-Python reference implementation of the manifest's Merkle tree, built level by level without blocks."""

import hashlib
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row.get(name) for name in FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(nodes, fan_out):
    """Return the root hash and each input node's Merkle proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fan_out], pos % fan_out
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def audit(rows, tamper, fan_out=3):
    """Yield each row's digests, proof hash, and the root recomputed from ``tamper(row)`` and the original proof."""

    def sort_key(row):
        source = row.get("source")
        doc_id = row.get("doc_id")
        return (
            source is not None,
            (source or "").encode(),
            doc_id is None,
            doc_id or 0,
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(
            sorted(rows, key=sort_key), lambda row: row.get("source")
        )
    ]
    trees = [
        build_tree([leaf(row) for row in source_rows], fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in trees], fan_out)
    for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, leaf_proof in zip(source_rows, leaf_proofs):
            computed_hash = leaf(tamper(row))
            for left, right in leaf_proof + subroot_proof:
                computed_hash = digest(*left, computed_hash, *right)
            yield {
                "doc_id": row.get("doc_id"),
                "leaf": leaf(row),
                "subroot": subroot,
                "root": root,
                "proof_sha256": digest(
                    *(
                        node
                        for left, right in leaf_proof + subroot_proof
                        for node in left + right
                    )
                ),
                "folded_root": computed_hash,
                "verified": computed_hash == root,
            }
