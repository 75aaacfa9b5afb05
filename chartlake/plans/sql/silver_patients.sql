SELECT * FROM patient_model
