"""DataFrame -> DataFrame operators of the STAGING and CURATED layers and the RAW reports."""
