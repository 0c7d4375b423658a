"""Which reference SQL file states the result of which table-folder entry point."""

from __future__ import annotations

from termflow.jobs import indexing, loading, resume, scoring

# Entry point -> reference SQL in termflow/jobs/sql/.
REFERENCE_SQL = {
    "extract_terms": (scoring.extract_terms, "terms_of_text_records"),
    "term_counts": (scoring.term_counts, "term_counts_of_text_records"),
    "term_frequencies": (scoring.term_frequencies, "term_frequencies_of_text_records"),
    "document_count": (scoring.document_count, "document_count_of_text_records"),
    "document_count_changelog": (scoring.document_count_changelog, "running_document_count_of_text_records"),
    "term_frequency_output": (scoring.term_frequency_output, "term_frequency_records_of_text_records"),
    "running_document_frequency": (scoring.running_document_frequency, "running_document_frequency_of_text_records"),
    "final_document_frequencies": (scoring.final_document_frequencies, "final_document_frequencies_of_text_records"),
    "score_text_records": (scoring.score_text_records, "tf_idf_of_text_records"),
    "score_document_records": (scoring.score_document_records, "tf_idf_of_document_records"),
    "most_important_term": (scoring.most_important_term, "top_terms_of_text_records"),
    "top_terms_by_source": (scoring.top_terms_by_source, "top_terms_by_topic"),
    "top_term_changelog": (scoring.top_term_changelog, "top_term_changelog_of_text_records"),
    "validate_text_records": (scoring.validate_text_records, "quarantined_text_records"),
    "union_inputs": (scoring.union_inputs, "text_records_of_all_topics"),
    "guard_document_count": (scoring.guard_document_count, "guarded_term_frequency_records"),
    "score_term_frequency_records": (scoring.score_term_frequency_records, "tf_idf_of_term_frequency_records"),
    "resume_score_text_records": (resume.resume_score_text_records, "tf_idf_of_text_records_from_middle_seq"),
    "documents_terms": (scoring.documents_terms, "terms_of_documents"),
    "documents_tf_idf": (scoring.documents_tf_idf, "tf_idf_of_documents"),
    "documents_top_terms": (scoring.documents_top_terms, "top_terms_of_documents"),
    "latest_text_per_key": (indexing.latest_text_per_key, "latest_text_per_key"),
    "index_document_records": (indexing.index_document_records, "index_merged_with_document_records"),
    "list_objects": (loading.list_objects, "objects_under_corpus_prefix"),
    "filter_objects": (loading.filter_objects, "objects_matching_txt"),
    "list_object_uris": (loading.list_object_uris, "corpus_uri_records"),
    "validate_uri_records": (loading.validate_uri_records, "unloadable_uri_records"),
}
