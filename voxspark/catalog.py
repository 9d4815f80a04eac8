"""Fixed facts about the label vector of a series."""

# The 14 label columns of a series, in the fixed label order (label_idx 0..13).
LABEL_COLUMNS = (
    "left_infraclinoid_ica",
    "right_infraclinoid_ica",
    "left_supraclinoid_ica",
    "right_supraclinoid_ica",
    "left_mca",
    "right_mca",
    "acom",
    "left_aca",
    "right_aca",
    "left_pcom",
    "right_pcom",
    "basilar_tip",
    "other_posterior",
    "aneurysm_present",
)

# The primary label: the stratification key of every sample and split.
PRIMARY_LABEL = "aneurysm_present"

# Texts read as a missing value in an id column (the pandas default NA tokens).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def catalog_labels(catalog_df):
    """(label_idx, column_name, mirror_column) rows of a label catalogue, in index order.

    The catalogue has one row per label (14), so bringing it to the driver is bounded.
    """
    rows = catalog_df.select("label_idx", "column_name", "mirror_column").orderBy("label_idx").collect()
    return [(int(r["label_idx"]), r["column_name"], r["mirror_column"]) for r in rows]
