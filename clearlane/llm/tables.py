"""Table definitions for the text datasets in a data folder."""

from clearlane.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Evaluation items, which must not leak into training data.
BENCHMARK = Table("benchmark", "item_id bigint, text string")

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

PAGES = Table("pages", "page_id bigint, url string, html string")
