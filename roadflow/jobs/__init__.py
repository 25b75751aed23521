"""Jobs that read from the locations configured in ``Settings``, apply operators and write the results."""
