from tilewise.plans.catalog import main

if __name__ == "__main__":
    main()
