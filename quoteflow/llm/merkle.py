"""Merkle trees for documents: paragraphs are hashed into sections, and sections into a root.

Each line is a paragraph. A section starts at a Markdown heading, after a blank line, or after a
paragraph selected by its digest (content-defined chunking, about one in eight). An edit therefore
changes only its own subtree, however far it shifts the following text. Sentences are the leaves, so
a text with one long paragraph remains similar to its edited version. All digests are lowercase hex
SHA-256, with a different prefix byte hashed in at each level for domain separation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import with_costly_column
from quoteflow.llm.tables import let

_SENTENCE = "\x00"
_PARAGRAPH = "\x01"
_SECTION = "\x02"
_ROOT = "\x03"
_SPACE_AFTER_SENTENCE = " (?<=[.!?] )"
_DIGEST_CHARS = 64

# One in eight hex digests sorts below this string.
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint, tree`` for each row. Only identical texts share a fingerprint.

    A null text is treated as empty, which yields one empty paragraph. Texts are hashed in full, in
    linear time and without a shuffle. Duplicate rows and null ids are kept, other columns are
    ignored, and empty input produces empty output.
    """
    trees = with_costly_column(
        docs.select("doc_id", "text"), "tree", build_merkle_tree(F.col("text"))
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``, each section with ``digest`` and ``paragraphs``.

    Each paragraph, and each of its ``sentences``, has a ``digest`` and a length in ``chars``.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _parent_digest(_ROOT, sections).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 if the roots match, otherwise the fraction of the trees' text in shared leaves.

    Each distinct sentence counts once, weighted by length. Different texts always score below 1.
    """
    left_leaves = _leaf_labels(left)
    right_leaves = _leaf_labels(right)
    shared_chars = _sum_leaf_chars(F.array_intersect(left_leaves, right_leaves))
    similarity = shared_chars / (
        _sum_leaf_chars(F.array_union(left_leaves, right_leaves)) + 1
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(
    pairs: DataFrame, before_col: str = "before", after_col: str = "after"
) -> DataFrame:
    """Diff the two trees in each row, returning ``doc_id, change, section, paragraph, chars``.

    Pairs with equal roots are skipped, and only sections missing from the other tree are expanded.
    Within them, a paragraph missing from the other side is ``removed`` or ``added``, with a 0-based
    index within its section in its own tree. Paragraphs that only moved are not reported. A null
    tree has no paragraphs, and duplicate rows are each reported.
    """
    trees = F.array(
        F.struct(
            F.lit("removed").alias("change"),
            F.col(before_col)["sections"].alias("sections"),
        ),
        F.struct(
            F.lit("added").alias("change"),
            F.col(after_col)["sections"].alias("sections"),
        ),
    )
    roots = F.col(before_col)["root"], F.col(after_col)["root"]
    sections = (
        pairs.filter(~roots[0].eqNullSafe(roots[1]))
        .select("doc_id", F.xxhash64("doc_id", *roots).alias("pair"), F.inline(trees))
        .select(
            "doc_id",
            "pair",
            "change",
            F.posexplode("sections").alias("section", "branch"),
        )
    )
    paragraphs = _find_unmatched_branches(sections).select(
        *("doc_id", "pair", "change", "section"),
        F.posexplode("branch.paragraphs").alias("paragraph", "branch"),
    )
    return _find_unmatched_branches(paragraphs).select(
        "doc_id", "change", "section", "paragraph", "branch.chars"
    )


def _find_unmatched_branches(branches: DataFrame) -> DataFrame:
    """Return the branches whose digest occurs on only one side of their pair."""
    digest_window = Window.partitionBy("pair", "branch.digest")
    is_unmatched = F.min("change").over(digest_window) == F.max("change").over(
        digest_window
    )
    return (
        branches.withColumn("one_sided", is_unmatched)
        .filter("one_sided")
        .drop("one_sided")
    )


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children["digest"], ""))


def _build_paragraph_node(line: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        digest = _digest(_SENTENCE, sentence)
        return F.struct(digest.alias("digest"), F.length(sentence).alias("chars"))

    return let(
        F.transform(F.split(line, _SPACE_AFTER_SENTENCE), build_leaf),
        lambda sentences: F.struct(
            _parent_digest(_PARAGRAPH, sentences).alias("digest"),
            F.length(line).alias("chars"),
            line.startswith("#").alias("heading"),
            sentences.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_boundary(index: Column) -> Column:
        previous = F.get(paragraphs, index - 1)
        follows_break = (previous["chars"] == 0) | (
            previous["digest"] < _SECTION_BOUNDARY_THRESHOLD
        )
        return (
            (index == 0)
            | (index == F.size(paragraphs))
            | follows_break
            | F.get(paragraphs, index)["heading"]
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        return F.struct(
            _parent_digest(_SECTION, children).alias("digest"),
            children.alias("paragraphs"),
        )

    def split_into_sections(boundaries: Column) -> Column:
        count = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, count), F.slice(boundaries, 2, count), build_section
        )

    return let(
        F.filter(F.sequence(F.lit(0), F.size(paragraphs)), is_section_boundary),
        split_into_sections,
    )


def _leaf_labels(tree: Column) -> Column:
    """Encode each sentence's digest and length as one string that array set functions can hash."""
    leaves = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.transform(leaves, lambda leaf: F.concat(leaf["digest"], leaf["chars"]))


def _sum_leaf_chars(labels: Column) -> Column:
    return F.aggregate(
        labels,
        F.lit(0).cast("long"),
        lambda acc, label: acc + F.substr(label, F.lit(_DIGEST_CHARS + 1)).cast("long"),
    )
