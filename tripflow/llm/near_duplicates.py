"""Near-duplicate documents by SimHash: every document with its group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.simhash import fingerprints, links
from tripflow.llm.storage import stored


def group(documents: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `documents`.

    Documents are linked if their fingerprints over `shingle`-word shingles differ in at
    most `radius` bits; `component_id` is the smallest id reachable over links. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows
    and ids stay; a row with a null id belongs to a group but never names one.
    """
    marked = stored(documents.select(F.col(doc_id).alias("doc_id"),
                                     fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
