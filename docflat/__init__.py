"""docflat: nested JSON case documents to flat tables with PySpark.

The most used entry points, re-exported:

* :func:`read_documents`, :func:`documents`: landed files or folders to one row per document;
* :func:`project`, :func:`flatten_struct`, :func:`unnest`, :func:`unnest_chain`, :func:`flatten`:
  nested projection and unnesting;
* :func:`extract`: the five fixed case extracts;
* :func:`query`: SQL over documents as ``target_table``;
* :func:`write_csv`, :func:`preview`: export and ordered previews;
* :func:`convert`: the folder-to-CSV conversion job.
"""

from docflat.operators.nested import flatten, flatten_struct, project, unnest, unnest_chain
from docflat.plans.document_sql import query
from docflat.sources.landing import documents, read_documents

__all__ = [
    "documents", "flatten", "flatten_struct", "project", "query",
    "read_documents", "unnest", "unnest_chain",
]
