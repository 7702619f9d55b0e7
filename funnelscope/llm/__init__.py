"""Text corpus preparation for language-model training.

The operators expect these input columns:

- documents: ``doc_id`` (integer) and ``text``, and where needed ``lang`` and ``source``
- embeddings: ``vec_id`` (integer), ``embedding`` (array of numbers) and ``label``
- pages: ``url`` and ``html``
- benchmark: ``item_id`` and ``text``

Extra columns never affect the result, regardless of name. Operators that return input rows pass
them through, and an output column replaces an input column of the same name. Empty input produces
empty output. See each operator's docstring for null and duplicate handling.
"""
