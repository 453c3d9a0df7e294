"""The jobs a user can run by name, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hanprep.plans import (
    catalogue, classifier, companies, crawling, datasets, fact_check, generation_log, length_limits, questions,
    resumes, runs, top_up,
)
from hanprep.streaming import call_log, listings

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # call log
    "request_outcomes": generation_log.request_outcomes,
    "strip_text": generation_log.strip_text_report,
    "call_status_summary": generation_log.call_status_summary,
    "late_call_report": generation_log.late_call_report,
    "run_timeline": generation_log.run_timeline,
    "latency_quantiles": generation_log.latency_quantiles,
    "retry_backoff_audit": generation_log.retry_backoff_audit,
    "plan_target": generation_log.plan_target,
    "run_report": generation_log.run_report,
    "question_success_rates": generation_log.question_success_rates,
    "v1_round_histogram": generation_log.v1_round_histogram,
    "answer_length_by_level": generation_log.answer_length_by_level,
    "length_limit_check": length_limits.length_limit_check,
    "failure_previews": generation_log.failure_previews,
    "question_failure_top": generation_log.question_failure_top,
    "call_log_compaction": generation_log.call_log_compaction,
    "near_duplicate_answers": generation_log.near_duplicate_answers,
    "daily_generation_volume": generation_log.daily_generation_volume,
    "answer_level_classifier": classifier.answer_level_classifier,
    # datasets
    "instruction_dataset": datasets.instruction_dataset,
    "feedback_dataset": datasets.feedback_dataset,
    "levelled_feedback_dataset": datasets.levelled_feedback_dataset,
    "category_yield": datasets.category_yield,
    "levelled_top_up": top_up.levelled_top_up,
    # streams over the call log
    "call_log_stream": call_log.call_log_stream,
    "hourly_calls_stream": call_log.hourly_calls_stream,
    "instruction_stream": call_log.instruction_stream,
    # question bank and generation with the offline backend
    "question_quarantine": questions.question_quarantine,
    "distinct_questions_estimate": questions.distinct_questions_estimate,
    "duplicate_questions": questions.duplicate_questions,
    "question_bank_merge": questions.question_bank_merge,
    "expand_levels": questions.expand_levels,
    "repeat_slots": questions.repeat_slots,
    "render_prompt": questions.render_prompts,
    "generate": questions.one_answer,
    "generate_answers": questions.generate_answers,
    "generate_level_answers": questions.generate_level_answers,
    "levelled_pairs_stub": questions.levelled_pairs_stub,
    "fill_quota": questions.fill_quota,
    "generate_feedback": questions.generate_feedback,
    "levelled_generation_run": runs.levelled_generation_run,
    # company pages
    "link_profile_freshness": companies.link_profile_freshness,
    "profile_fetch_queue": crawling.profile_fetch_queue,
    "listing_changes": crawling.listing_changes,
    "company_links_stream": listings.company_links_stream,
    "extract_cards": companies.extract_cards,
    "page_name_sets": companies.page_name_sets,
    "append_listings": companies.append_listings,
    "company_links": companies.company_links,
    "crawl_summary": companies.crawl_summary,
    "distinct_company_links": companies.distinct_company_links,
    "extract_text": companies.extract_text,
    "extract_attr": companies.extract_attr,
    "extract_all": companies.extract_all,
    "join_nonblank": companies.join_keywords,
    "profile_page_validation": companies.profile_page_validation,
    "profile_upsert": companies.profile_upsert,
    "company_facet_counts": companies.company_facet_counts,
    "filter_facets": companies.filter_companies,
    "profile_field_coverage": companies.profile_field_coverage,
    "profile_history": companies.profile_history,
    "company_details": companies.company_details,
    "company_catalogue": catalogue.company_catalogue,
    "salary_figures": companies.salary_figures,
    # résumés
    "resume_page_gaps": resumes.resume_page_gaps,
    "resume_reply_validation": resumes.resume_reply_validation,
    "resume_facts": resumes.resume_facts,
    "resume_fact_check": fact_check.resume_fact_check,
    "resume_chunks": resumes.resume_chunks,
    "extract_resume": resumes.extract_resume,
}
