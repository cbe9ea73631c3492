FROM ${questionnaire_export}
