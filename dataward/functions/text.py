"""Text normalisation, host extraction and fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity names that move data out of its home location (egress).
EGRESS_ACTIVITIES = (
    "FileUploaded", "FileCopiedToRemovableMedia", "FileCopiedToNetworkShare",
    "FileCopiedToCloud", "FileTransferredByAIP", "FilePrinted",
    "ContentExtractionAllowed", "AccessByUnallowedApp", "FileUploadedToCloud",
    "FileCopiedToClipboard", "BrowserUpload",
    "File copied to removable media", "File created on removable media",
    "File copied to remote desktop session", "File copied to cloud",
    "File copied to network share", "File uploaded to cloud",
    "File copied to clipboard", "File printed", "File uploaded",
)

# Removable-media and remote-session activity names, compared ignoring case.
REMOVABLE_MEDIA_ACTIVITIES = (
    "File copied to removable media", "File created on removable media",
    "File copied to remote desktop session", "FileCopiedToRemovableMedia",
    "FileCreatedOnRemovableMedia", "FileCopiedToRemoteDesktopSession",
)

# Account-name patterns that mark service (non-person) accounts, case-insensitive.
SERVICE_ACCOUNT_PATTERN = r"(?i)(^svc[_.-]|^service[_.-]|@.*\.onmicrosoft\.com$|^app@|^s-\d)"

GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


# White space as regular expressions' \s know it: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"
BOM = "\ufeff"


def strip(col: Column) -> Column:
    """Trim all white space (tabs and newlines too) and a leading BOM.

    Character-set trims, not a regular expression: this runs on every text
    field of every record, so it must stay cheap.
    """
    return F.rtrim(F.ltrim(col, F.lit(WHITE_SPACE + BOM)), F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """Stripped text, or null when empty."""
    s = strip(col)
    return F.when(s != "", s)


def norm(col: Column) -> Column:
    """Trim, collapse white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip(col), r"\s+", " "))


def is_guid(col: Column) -> Column:
    return F.coalesce(col.rlike(GUID_PATTERN), F.lit(False))


def host_of(col: Column) -> Column:
    """Host name inside a URL, path or bare name; null when not host-like.

    Empty text, or text with a space but no scheme, has no host.  The authority
    after the first ``://``, up to a slash, question mark or hash, (else the text before the first ``/``) loses any
    ``user@`` and ``:port``; the result must hold a dot and no backslash.
    """
    t = strip(col)
    has_scheme = F.instr(t, "://") > 0
    rest = F.when(has_scheme, F.regexp_extract(t, "://([^/?#]*)", 1)) \
        .otherwise(F.substring_index(t, "/", 1))
    rest = F.substring_index(rest, "@", -1)
    rest = F.lower(F.substring_index(rest, ":", 1))
    ok = ((t != "") & ~((F.instr(t, " ") > 0) & ~has_scheme)
          & (F.instr(rest, ".") > 0) & (F.instr(rest, "\\") == 0))
    return F.when(ok, rest)


def after_first_at(col: Column) -> Column:
    """Lower-cased text after the first '@', null without one."""
    pos = F.instr(col, "@")
    return F.when(pos > 0, F.lower(F.substring(col, pos + 1, 1 << 30)))


def folder_of(path: Column) -> Column:
    """Text before the last '/' or '\\'; null when none or it is the first character."""
    folder = F.regexp_extract(path, r"^(.*)[/\\][^/\\]*$", 1)
    return F.when(F.length(folder) > 0, folder)


def leaf_of(path: Column) -> Column:
    """Text after the last '/' or '\\' (the whole text when there is none)."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def snake_case(col: Column) -> Column:
    """'_' before an upper-case letter that follows a lower-case letter or digit, then lower."""
    return F.lower(F.regexp_replace(col, r"([a-z0-9])([A-Z])", "$1_$2"))
