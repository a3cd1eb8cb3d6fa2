"""Operators that turn a text corpus into training data for language models.

They take documents as rows with `doc_id` and `text` columns, and share these conventions:

- Other columns pass through, unless an output column with the same name overwrites them.
- Empty input produces an empty result with the usual schema.
- Each document is processed whole and must fit in a task's memory. Groups of documents do not need to fit.
- Intermediate tables are written to the shared directory, so losing an executor reruns only its own tasks.

Each operator documents how it handles nulls, ties and duplicate rows.
"""
