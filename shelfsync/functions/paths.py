"""Archive paths of e-book zips.

Two layouts exist. With ``d`` the publisher domain with every ``www.`` removed::

    d == shared_domain:  {root}\\{d}\\{d}\\Uploads\\ZKitapZip\\{book_id}-{zip_version}
    otherwise:           {root}\\{d}\\httpdocs\\Uploads\\ZKitapZip\\{book_id}-{zip_version}

A path exists only when the raw domain, the book id and the zip version are all present, where
0 and the empty string count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive folder names below the host folder, as the archive server lays them out.
SITE_FOLDER = "httpdocs"
ZIP_FOLDER = "Uploads\\ZKitapZip"
SEPARATOR = "\\"


def normalize_domain(domain: Column) -> Column:
    """Remove every ``www.`` anywhere in the domain, case-sensitively, trimming nothing."""
    return F.replace(domain, F.lit("www."), F.lit(""))


def archive_host(domain: Column) -> Column:
    """The archive host folder: NULL for a missing domain, else the normalised domain."""
    return F.when(domain.isNotNull() & (domain != ""), normalize_domain(domain))


def archive_layout(host: Column, shared_domain: str) -> Column:
    """'none' without a host, 'shared' for the shared host, else 'own'."""
    return F.when(host.isNull(), "none").when(host == F.lit(shared_domain), "shared").otherwise("own")


def path_inputs_present(domain: Column, book_id: Column, zip_version: Column) -> Column:
    return (
        domain.isNotNull()
        & (domain != "")
        & book_id.isNotNull()
        & (book_id != 0)
        & zip_version.isNotNull()
        & (zip_version != "")
    )


def archive_path(
    domain: Column, book_id: Column, zip_version: Column, root: str, shared_domain: str
) -> Column:
    """The archive path of a book's zip, or NULL when an input is missing."""
    host = normalize_domain(domain)
    middle = F.when(host == F.lit(shared_domain), host).otherwise(F.lit(SITE_FOLDER))
    path = F.concat(
        F.lit(root),
        F.lit(SEPARATOR),
        host,
        F.lit(SEPARATOR),
        middle,
        F.lit(SEPARATOR + ZIP_FOLDER + SEPARATOR),
        book_id.cast("string"),
        F.lit("-"),
        zip_version,
    )
    return F.when(path_inputs_present(domain, book_id, zip_version), path)


def missing_path_inputs(domain: Column, book_id: Column, zip_version: Column) -> Column:
    """Names of the missing path inputs, in the order domain, book_id, zip_version."""
    return F.array_compact(
        F.array(
            F.when(domain.isNull() | (domain == ""), F.lit("domain")),
            F.when(book_id.isNull() | (book_id == 0), F.lit("book_id")),
            F.when(zip_version.isNull() | (zip_version == ""), F.lit("zip_version")),
        )
    )
