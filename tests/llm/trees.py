"""Sequential reference implementation of Merkle trees over documents."""

from itertools import groupby

from tests.llm.dialogues import sha256


def hash_leaf(row):
    """Hash a row's values, which must be in manifest column order."""
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_reference_tree(nodes, fan_out):
    """Return the root hash and each input node's proof as ``(left, right)`` siblings per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs, strict=True):
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        positions = [pos // fan_out for pos in positions]
        nodes = [
            sha256("".join(nodes[i : i + fan_out]))
            for i in range(0, len(nodes), fan_out)
        ]
    return nodes[0], proofs


def expected_manifest(data, fan_out=3):
    """Yield sorted ``(row, leaf, subroot, root, proof)`` for rows starting with id and source."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(data, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_reference_tree([hash_leaf(row) for row in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = (
        build_reference_tree([subroot for subroot, _ in subtrees], fan_out)
        if subtrees
        else (None, [])
    )
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(group, proofs, strict=True):
            yield row, hash_leaf(row), subroot, root, proof + subroot_proof


def compute_root_from_proof(node, proof):
    for left, right in proof:
        node = sha256(left + node + right)
    return node
