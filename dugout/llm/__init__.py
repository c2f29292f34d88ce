"""Text-corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its own interface; `queries` applies them to a folder
of tables. Nothing else in the library imports this package.
"""
