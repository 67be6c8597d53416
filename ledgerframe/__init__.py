"""ledgerframe: financial-statement collection data as Spark DataFrame jobs.

The package turns stored statement pages and fact files of listed companies into
typed long facts, published reports and collection audits. Scalar logic lives in
``functions`` as native Column expressions; table work lives in ``operators`` as
``DataFrame -> DataFrame`` functions; ``sources`` reads and writes files and
parses stored HTML; ``plans`` holds entry-point jobs; ``streaming`` holds the
incremental loaders.
"""

from ledgerframe.schema import STATEMENTS

__all__ = ["STATEMENTS"]
