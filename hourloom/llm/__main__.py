"""`python -m hourloom.llm`: one command per query, which writes its result as Parquet."""

import sys

from hourloom.cli import as_command, main
from hourloom.llm import queries

_QUERIES = (
    queries.page_texts,
    queries.document_quality,
    queries.document_languages,
    queries.similar_documents,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.document_pieces,
    queries.packed_documents,
)
COMMANDS = {query.__name__.replace("_", "-"): as_command(query) for query in _QUERIES}

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
