"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Unless documented otherwise, each operator takes ``docs`` with a bigint ``doc_id`` and a string ``text``, and:

- null text is treated as an empty string, and text is never truncated;
- ids may be null or duplicated, and each input row is treated as a separate document;
- empty input produces an empty result;
- extra columns are ignored or passed through, and any that share a name with an output column are overwritten.
"""
